SELECT column_name, category, review_count FROM {category_counts} WHERE review_count <= 5
