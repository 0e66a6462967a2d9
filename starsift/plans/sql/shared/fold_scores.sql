-- Each run's metrics per fold; the null fold is the test set. The AUC is the rank-sum statistic.
WITH ranked AS (
    SELECT *, (probability > 0.5)::INT AS predicted, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM {usable_scores} WINDOW rising AS (PARTITION BY run_name, fold ORDER BY probability)
)
SELECT run_name, fold, count(*) AS row_count, avg((predicted = outcome)::INT) AS accuracy,
    sum(predicted * outcome) / greatest(sum(predicted), 1) AS "precision",
    sum(predicted * outcome) / greatest(sum(outcome), 1) AS recall,
    2 * sum(predicted * outcome) / greatest(sum(predicted + outcome), 1) AS f1,
    (sum(mean_rank * outcome) - sum(outcome) * (sum(outcome) + 1) / 2) / nullif(sum(outcome) * sum(1 - outcome), 0)
        AS roc_auc
FROM ranked GROUP BY run_name, fold
