WITH arrived AS (
    SELECT strftime(make_timestamp(epoch_us(scored_at)), '%Y-%m') AS period, 'current' AS side, * FROM scored_current
), scored AS (
    FROM arrived
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT period) FROM arrived)), 'reference', * FROM scored_reference
), classes AS {class_scores}, measured AS (
    SELECT period, sum(c.hits) / sum(c.support) AS accuracy, avg(c.f1) AS macro_f1,
        accuracy - sum(r.hits) / sum(r.support) AS accuracy_delta, macro_f1 - avg(r.f1) AS macro_f1_delta,
        round(least(accuracy_delta, macro_f1_delta), 9) <= -0.05 OR round(min(c.f1 - r.f1), 9) <= -0.10
            AS alert_detected
    FROM classes r JOIN classes c USING (period, label) WHERE r.side = 'reference' AND c.side = 'current'
    GROUP BY period HAVING sum(c.support) > 0 AND sum(r.support) > 0
), sizes AS (
    SELECT period, count(*) AS row_count, count(target_label || predicted_label) AS evaluated_rows FROM arrived
    GROUP BY period
)
SELECT period AS year_month, * EXCLUDE (period) FROM sizes LEFT JOIN measured USING (period)
