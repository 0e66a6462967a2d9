WITH cells AS {review_variables}, compared_numbers AS (
    SELECT coalesce(year_month, '') AS period, variable, side, value FROM cells WHERE side = 'current'
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT coalesce(year_month, '')) FROM cells WHERE side = 'current')), variable, side,
        value
    FROM cells WHERE side = 'reference'
)
SELECT nullif(period, '') AS year_month, variable, current_rows,
    current_missing_rate - reference_missing_rate AS missing_rate_change, psi, ks_p_value, drift_detected
FROM {numeric_drift}
