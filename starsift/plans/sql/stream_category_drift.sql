WITH cells AS (
    SELECT side, coalesce(year_month, '') AS month,
        unnest(['brand', 'manufacturer', 'primary_category']) AS column_name,
        unnest([brand, manufacturer, primary_category]) AS category
    FROM {all_reviews}
), compared_texts AS (
    SELECT month AS period, column_name, side, category FROM cells WHERE side = 'current'
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT month) FROM cells WHERE side = 'current')), column_name, side, category
    FROM cells WHERE side = 'reference'
)
SELECT column_name, nullif(period, '') AS year_month, current_rows, psi, tvd, new_categories, drift_detected
FROM {category_drift}
