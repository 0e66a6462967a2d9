WITH cells AS {monitored_cells}, shared AS (
    SELECT column_name, bool_and(kind IN ('INTEGER', 'BIGINT', 'DOUBLE', 'BOOLEAN')) AS is_number
    FROM cells GROUP BY column_name HAVING count(DISTINCT side) = 2
), compared_numbers AS (
    SELECT '' AS period, column_name AS variable, side,
        CASE category WHEN 'true' THEN 1 WHEN 'false' THEN 0 ELSE TRY_CAST(category AS DOUBLE) END AS value
    FROM cells JOIN shared USING (column_name) WHERE is_number
), compared_texts AS (
    SELECT '' AS period, column_name, side, category FROM cells JOIN shared USING (column_name) WHERE NOT is_number
)
FROM {drift_rows}
