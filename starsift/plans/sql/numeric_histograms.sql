WITH spans AS (
    SELECT *, min(value) OVER (PARTITION BY variable) AS lo, max(value) OVER (PARTITION BY variable) AS hi
    FROM {review_variables} WHERE side = 'reference' AND sentiment IS NOT NULL AND value IS NOT NULL
), binned AS (SELECT *, if(hi = lo, 0, least(29, floor(30 * (value - lo) / (hi - lo))))::INT AS bin_no FROM spans)
SELECT variable, sentiment, bin_no, lo + bin_no * (hi - lo) / 30 AS lower_edge,
    lower_edge + (hi - lo) / 30 AS upper_edge,
    count(*) AS review_count,
    review_count / nullif((hi - lo) / 30, 0) / sum(review_count) OVER (PARTITION BY variable, sentiment) AS density
FROM binned GROUP BY variable, sentiment, bin_no, lo, hi
