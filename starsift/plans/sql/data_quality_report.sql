SELECT side, column_name,
    CASE WHEN count(*) OVER (PARTITION BY column_name) = 1 THEN side || '_only'
         WHEN count(*) OVER (PARTITION BY column_name, kind) = 1 THEN 'type_changed' ELSE 'same' END AS schema_status,
    count(*) AS row_count, count(*) - count(category) AS null_count, count(DISTINCT category) AS distinct_count,
    min(number) AS minimum, avg(number) AS mean, median(number) AS median, max(number) AS maximum,
    stddev_samp(number) AS stddev
FROM (
    SELECT *, if(kind IN ('INTEGER', 'BIGINT', 'DOUBLE'), TRY_CAST(category AS DOUBLE), NULL) AS number
    FROM {monitored_cells}
) GROUP BY side, column_name, kind
