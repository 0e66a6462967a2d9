WITH compared_numbers AS (
    SELECT '' AS period, 'confidence' AS variable, side, confidence AS value FROM {scored_sides}
), compared_texts AS (
    SELECT '' AS period, unnest(['predicted_label', 'target_label']) AS column_name, side,
        unnest([predicted_label, target_label]) AS category
    FROM {scored_sides}
)
FROM {drift_rows}
