WITH counted AS (
    SELECT *, count(value) OVER (PARTITION BY variable, value) AS ties FROM {review_variables} WHERE side = 'reference'
), figures AS (
    SELECT variable, count(value) AS value_count, count(DISTINCT value) AS distinct_count, avg(value) AS mean,
        first(value ORDER BY ties DESC, value) AS mode, min(value) AS minimum,
        quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
        quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.95) AS p95, max(value) AS maximum,
        stddev_samp(value) AS stddev,
        if(value_count >= 3 AND distinct_count = 1, 0, skewness(value)) AS skewness,
        if(value_count >= 4 AND distinct_count = 1, 0, kurtosis(value)) AS kurtosis
    FROM counted GROUP BY variable
)
SELECT *,
    CASE WHEN skewness > 1 THEN 'Sesgo positivo fuerte' WHEN skewness > 0.5 THEN 'Sesgo positivo moderado'
         WHEN skewness < -1 THEN 'Sesgo negativo fuerte' WHEN skewness < -0.5 THEN 'Sesgo negativo moderado'
         ELSE 'Distribución aproximadamente simétrica' END AS skew_label,
    CASE WHEN kurtosis > 1 THEN 'Alta concentración y posibles colas pesadas'
         WHEN kurtosis < -1 THEN 'Distribución más plana que una normal'
         ELSE 'Curtosis cercana a una distribución normal' END AS kurtosis_label
FROM figures
