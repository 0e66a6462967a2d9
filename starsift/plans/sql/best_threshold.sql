WITH sweep AS {threshold_scores}, chosen AS (
    SELECT *, 'best_f1' AS rule, false AS fell_back FROM sweep WHERE NOT is_test AND threshold_pct BETWEEN 20 AND 70
    QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY f1 DESC, recall DESC, "precision" DESC, threshold_pct) = 1
    UNION ALL
    SELECT *, 'precision_floor', false FROM sweep WHERE NOT is_test AND "precision" >= 0.35
    QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY f1 DESC, "precision" DESC, recall DESC, threshold_pct) = 1
    UNION ALL
    SELECT *, 'precision_floor', true FROM sweep WHERE NOT is_test
    QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY f1 DESC, "precision" DESC, threshold_pct) = 1
        AND max("precision") OVER (PARTITION BY run_name) < 0.35
)
SELECT run_name, rule, threshold_pct, chosen."precision", chosen.recall, chosen.f1, fell_back,
    coalesce(test.f1, 0) AS test_f1
FROM chosen LEFT JOIN (FROM sweep WHERE is_test) test USING (run_name, threshold_pct)
