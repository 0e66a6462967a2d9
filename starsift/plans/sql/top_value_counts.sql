SELECT column_name, value_rank, category, review_count, 100 * review_count / total AS share_pct
FROM {category_counts} WHERE value_rank <= 10
