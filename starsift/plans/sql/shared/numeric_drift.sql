-- Drift measures of the outer query's compared_numbers (period, variable, side, value).
WITH gaps AS (
    SELECT *, abs(
        count(value) FILTER (side = 'reference') OVER (comparison ORDER BY value)
            / nullif(count(value) FILTER (side = 'reference') OVER comparison, 0)
        - count(value) FILTER (side = 'current') OVER (comparison ORDER BY value)
            / nullif(count(value) FILTER (side = 'current') OVER comparison, 0)) AS gap
    FROM compared_numbers WINDOW comparison AS (PARTITION BY period, variable)
), tests AS (
    SELECT period, variable, count(*) FILTER (side = 'current') AS current_rows,
        coalesce(avg((value IS NULL)::INT) FILTER (side = 'reference'), 0) AS reference_missing_rate,
        coalesce(avg((value IS NULL)::INT) FILTER (side = 'current'), 0) AS current_missing_rate,
        count(value) FILTER (side = 'reference') AS reference_count,
        count(value) FILTER (side = 'current') AS current_count,
        avg(value) FILTER (side = 'reference') AS reference_mean, avg(value) FILTER (side = 'current') AS current_mean,
        median(value) FILTER (side = 'reference') AS reference_median,
        median(value) FILTER (side = 'current') AS current_median, coalesce(max(gap), 0) AS ks_statistic,
        sqrt(reference_count * current_count / greatest(reference_count + current_count, 1)) AS s,
        if(s > 0, least(1, 2 * exp(-2 * pow((s + 0.12 + 0.11 / s) * ks_statistic, 2))), 1) AS ks_p_value
    FROM gaps GROUP BY period, variable
)
SELECT tests.*, coalesce(binned_psi, 0) AS psi,
    round(psi, 9) >= 0.2 OR round(ks_p_value, 9) < 0.05
        OR round(abs(current_missing_rate - reference_missing_rate), 9) >= 0.1 AS drift_detected
FROM tests LEFT JOIN (SELECT period, variable, max(psi) AS binned_psi FROM {numeric_bins} GROUP BY ALL)
    USING (period, variable)
