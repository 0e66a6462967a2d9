WITH compared_numbers AS (SELECT '' AS period, variable, side, round(value, 9) AS value FROM {risk_values})
SELECT variable AS column_name, reference_missing_rate, current_missing_rate, psi, ks_p_value, drift_detected
FROM {numeric_drift}
