SELECT run_name, row_count AS test_rows, accuracy, "precision", recall, f1, roc_auc,
    (row_number() OVER (ORDER BY round(f1, 4) DESC, round(roc_auc, 4) DESC NULLS LAST, run_name))::INT AS run_rank,
    run_rank = 1 AS is_best
FROM {fold_scores} WHERE fold IS NULL
