-- One row per review and numeric variable.
SELECT side, row_no, product_name, sentiment, year_month,
    unnest(['review_rating', 'num_helpful', 'review_length_chars', 'review_length_words']) AS variable,
    unnest([review_rating, num_helpful, review_length_chars, review_length_words]::DOUBLE[]) AS value
FROM {all_reviews}
