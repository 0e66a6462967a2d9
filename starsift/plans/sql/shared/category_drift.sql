-- Drift measures of the outer query's compared_texts (period, column_name, side, category).
WITH smoothed AS (
    SELECT *, (reference_share + 1e-6) / sum(reference_share + 1e-6) OVER (PARTITION BY period, column_name) AS r,
        (current_share + 1e-6) / sum(current_share + 1e-6) OVER (PARTITION BY period, column_name) AS c
    FROM {category_shares}
), distances AS (
    SELECT period, column_name, sum(current_count)::BIGINT AS current_rows, sum((c - r) * ln(c / r)) AS psi,
        sum(abs(current_share - reference_share)) / 2 AS tvd, count(*) FILTER (reference_count = 0) AS new_categories
    FROM smoothed GROUP BY period, column_name
), missing AS (
    SELECT period, column_name,
        coalesce(avg((category IS NULL)::INT) FILTER (side = 'reference'), 0) AS reference_missing_rate,
        coalesce(avg((category IS NULL)::INT) FILTER (side = 'current'), 0) AS current_missing_rate
    FROM compared_texts GROUP BY period, column_name
)
SELECT *, round(psi, 9) >= 0.2 OR round(tvd, 9) >= 0.2
    OR round(abs(current_missing_rate - reference_missing_rate), 9) >= 0.1 AS drift_detected
FROM distances JOIN missing USING (period, column_name)
