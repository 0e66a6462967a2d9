SELECT column_name,
    CASE WHEN kind = 'BOOLEAN' THEN 'Booleana'
         WHEN column_name LIKE '%date%' OR column_name LIKE '%time%' THEN 'Fecha'
         WHEN kind IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN 'Numérica'
         WHEN avg(length(category)) > 30 THEN 'Texto' ELSE 'Categórica' END AS semantic_type,
    count(*) AS row_count, (count(*) OVER ())::INT AS column_count, count(category) AS non_null_count,
    row_count - non_null_count AS null_count, 100 * null_count / row_count AS null_pct,
    count(DISTINCT category) + (null_count > 0)::INT AS distinct_count
FROM {review_cells} WHERE side = 'reference' GROUP BY column_name, kind
