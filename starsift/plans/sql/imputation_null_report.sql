WITH shared AS (
    SELECT column_name, count(*) FILTER (side = 'reference' AND category IS NULL) AS train_nulls_before,
        100 * train_nulls_before / count(*) FILTER (side = 'reference') AS train_null_pct,
        0::BIGINT AS train_nulls_after, count(*) FILTER (side = 'current' AND category IS NULL) AS new_nulls_before,
        if(train_nulls_before > 0, 0, new_nulls_before) AS new_nulls_after
    FROM {review_cells} GROUP BY column_name, kind HAVING count(DISTINCT side) = 2
)
FROM shared LEFT JOIN {learned_fills} USING (column_name)
UNION ALL
SELECT column_name || '_is_null', 0, 0, 0, 0, 0, NULL, NULL FROM shared WHERE train_nulls_before > 0
