WITH scored AS (
    SELECT experiment, make_timestamp(epoch_us(scored_at))::DATE AS run_date, target_label, predicted_label,
        target_label = predicted_label AS agrees
    FROM (SELECT 'reference' AS experiment, * FROM scored_reference
        UNION ALL BY NAME SELECT 'current' AS experiment, * FROM scored_current)),
classes AS (
    SELECT experiment, run_date, avg(agrees::INT) AS f1
    FROM (SELECT *, unnest([target_label, predicted_label]) AS label FROM scored WHERE agrees IS NOT NULL)
    GROUP BY experiment, run_date, label),
runs AS (
    SELECT experiment || '_' || strftime(run_date, '%Y%m%d') AS run_name, *
    FROM (SELECT experiment, run_date, count(agrees) AS evaluated_rows, avg(agrees::INT) AS accuracy
        FROM scored GROUP BY ALL)
    LEFT JOIN (SELECT experiment, run_date, avg(f1) AS f1_macro FROM classes GROUP BY ALL) USING (experiment, run_date)),
ranked AS (
    SELECT *, CASE WHEN evaluated_rows > 0 THEN row_number() OVER (
        PARTITION BY experiment
        ORDER BY round(f1_macro, 9) DESC NULLS LAST, round(accuracy, 9) DESC, run_date)::INT END AS run_rank
    FROM runs)
SELECT *, arg_min(run_name, run_rank) OVER (PARTITION BY experiment ORDER BY run_date) AS best_so_far
FROM ranked
