WITH cut AS (
    SELECT *, quantile_cont(value, 0.95) OVER (PARTITION BY variable) AS cutoff
    FROM {review_variables} WHERE side = 'reference'
)
SELECT variable, sentiment, cutoff, count(*) AS value_count, min(value) AS minimum, quantile_cont(value, 0.25) AS q1,
    median(value) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS maximum
FROM cut WHERE value <= round(cutoff, 9) AND sentiment IS NOT NULL GROUP BY variable, sentiment, cutoff
