WITH matrix_rows AS (
    SELECT side, target_label, list(row_count ORDER BY predicted_label) AS cells FROM {confusion_matrices} GROUP BY ALL
)
FROM {side_scores}
JOIN (SELECT side, list(cells ORDER BY target_label) AS confusion_values FROM matrix_rows GROUP BY side) USING (side)
