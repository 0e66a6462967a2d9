WITH runs AS (FROM {fold_scores} WHERE fold IS NULL), paired AS (
    SELECT *, (SELECT runs FROM runs WHERE run_name = 'base') AS base FROM runs WHERE run_name != 'base'
), listed AS (
    SELECT run_name, unnest(['accuracy', 'precision', 'recall', 'f1', 'roc_auc']) AS metric,
        unnest([base.accuracy, base."precision", base.recall, base.f1, base.roc_auc]) AS base_value,
        unnest([accuracy, "precision", recall, f1, roc_auc]) AS run_value,
        coalesce(round(f1, 4) > round(base.f1, 4)
            OR (round(f1, 4) = round(base.f1, 4) AND round(roc_auc, 4) > round(base.roc_auc, 4)), false) AS beats_base
    FROM paired WHERE base IS NOT NULL
)
SELECT run_name, metric, base_value, run_value, run_value - base_value AS difference, beats_base FROM listed
