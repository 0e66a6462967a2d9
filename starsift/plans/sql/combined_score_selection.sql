WITH means AS (
    SELECT run_name, unnest([4, 5]) AS scheme, avg(f1) AS mean_f1,
        if(count(roc_auc) = count(*), avg(roc_auc), NULL) AS mean_roc_auc,
        avg("precision") AS mean_precision, avg(recall) AS mean_recall
    FROM {fold_scores} WHERE fold IS NOT NULL GROUP BY run_name
)
SELECT *,
    if(scheme = 4,
        0.42 * mean_f1 + 0.28 * coalesce(mean_roc_auc, 0) + 0.22 * mean_precision + 0.08 * mean_recall
            - if(round(mean_precision, 9) < 0.25, 0.05, 0),
        0.38 * mean_f1 + 0.32 * coalesce(mean_roc_auc, 0) + 0.24 * mean_precision + 0.06 * mean_recall
            - if(round(mean_precision, 9) < 0.30, 0.04, 0)) AS combined_score,
    row_number() OVER (PARTITION BY scheme ORDER BY round(combined_score, 9) DESC, run_name) = 1 AS is_best
FROM means
