SELECT feature, stage, median(value) AS median, quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
    min(value) AS minimum, max(value) AS maximum
FROM (
    SELECT feature, unnest(['before', 'after']) AS stage, unnest([imputed_value, scaled_value]) AS value
    FROM {scaled_dataset_export}
) GROUP BY feature, stage
