SELECT variable, q1, q3, iqr, lower_fence, upper_fence, count(*) FILTER (breaks_iqr) AS outlier_count,
    100 * avg(breaks_iqr::INT) AS outlier_pct,
    min(value) FILTER (breaks_iqr) AS min_outlier, max(value) FILTER (breaks_iqr) AS max_outlier
FROM {judged_values} GROUP BY ALL
