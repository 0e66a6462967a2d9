WITH cells AS (
    SELECT side, row_no, column_name, coalesce(category, 'missing') AS level,
        list_position(['product_name', 'brand', 'primary_category'], column_name) AS place
    FROM {review_cells} WHERE place > 0
), features AS (
    SELECT column_name, level, (row_number() OVER (ORDER BY place, level) - 1)::INT AS number
    FROM cells WHERE side = 'reference' GROUP BY column_name, place, level
)
SELECT row_no, coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), []) AS active_indices,
    coalesce(list(column_name || '_' || level ORDER BY number) FILTER (number IS NOT NULL), []) AS active_features,
    (SELECT count(*)::INT FROM features) AS feature_count
FROM cells LEFT JOIN features USING (column_name, level) WHERE side = 'current' GROUP BY row_no
