WITH scored AS (SELECT '' AS period, * FROM {scored_sides}), classes AS {class_scores}
SELECT label, r.support AS reference_support, c.support AS current_support,
    r.precision_score AS reference_precision, c.precision_score AS current_precision,
    r.recall AS reference_recall, c.recall AS current_recall, r.f1 AS reference_f1, c.f1 AS current_f1,
    c.f1 - r.f1 AS f1_delta, if(round(f1_delta, 9) <= -0.10, 'Alerta', 'OK') AS status
FROM classes r JOIN classes c USING (label) WHERE r.side = 'reference' AND c.side = 'current'
