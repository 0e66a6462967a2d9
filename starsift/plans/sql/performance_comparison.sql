WITH figures AS (
    FROM (SELECT * EXCLUDE (row_count, evaluated_rows, dropped_rows, labels) FROM {side_scores})
    UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (side))))
), deltas AS (
    SELECT metric, r.value AS reference_value, c.value AS current_value, c.value - r.value AS delta,
        if(round(delta, 9) < 0, 'Baja', 'Mejora/estable') AS status,
        (SELECT coalesce(list(label ORDER BY label), []) FROM {class_metric_deltas} d WHERE d.status = 'Alerta')
            AS classes_with_f1_drop
    FROM figures r JOIN figures c USING (metric) WHERE r.side = 'reference' AND c.side = 'current'
)
SELECT *, len(classes_with_f1_drop) > 0
    OR bool_or(metric IN ('accuracy', 'macro_f1') AND round(delta, 9) <= -0.05) OVER () AS alert_detected
FROM deltas
