SELECT column_name, count(*) AS cardinality, 100 * cardinality / total AS cardinality_pct,
    (row_number() OVER (ORDER BY cardinality DESC, column_name))::INT AS cardinality_rank,
    first(category ORDER BY value_rank) AS dominant_value, max(review_count) AS dominant_count,
    100 * dominant_count / total AS dominant_pct, count(*) FILTER (review_count <= 5) AS rare_count
FROM {category_counts} GROUP BY column_name, total
