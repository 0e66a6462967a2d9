SELECT variable, mean, stddev, count(*) FILTER (breaks_zscore) AS outlier_count,
    100 * avg(breaks_zscore::INT) AS outlier_pct,
    min(value) FILTER (breaks_zscore) AS min_outlier, max(value) FILTER (breaks_zscore) AS max_outlier
FROM {judged_values} GROUP BY ALL
