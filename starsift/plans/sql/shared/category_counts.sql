-- The history's reviews per categorical column and value, most frequent first.
SELECT column_name, category, count(*) AS review_count,
    (row_number() OVER (PARTITION BY column_name ORDER BY review_count DESC, category NULLS LAST))::INT AS value_rank,
    sum(review_count) OVER (PARTITION BY column_name) AS total
FROM {review_cells}
WHERE side = 'reference' AND column_name IN
    ('brand', 'manufacturer', 'primary_category', 'categories', 'product_name', 'asins', 'do_recommend', 'username')
GROUP BY column_name, category
