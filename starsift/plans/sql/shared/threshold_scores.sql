-- Each run's metrics at each threshold, separately out of fold and on test.
WITH decided AS (
    SELECT *, probability >= threshold_pct::DOUBLE / 100 AS predicted
    FROM (SELECT *, unnest(range(15, 81))::INT AS threshold_pct FROM {usable_scores})
)
SELECT run_name, fold IS NULL AS is_test, threshold_pct,
    count(*) FILTER (predicted AND outcome = 1) AS tp, count(*) FILTER (predicted AND outcome = 0) AS fp,
    count(*) FILTER (NOT predicted AND outcome = 1) AS fn, count(*) FILTER (NOT predicted AND outcome = 0) AS tn,
    (tp + tn) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM decided GROUP BY run_name, is_test, threshold_pct
