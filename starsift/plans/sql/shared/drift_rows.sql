-- The drift report of the outer query's compared_numbers and compared_texts.
SELECT variable AS column_name, 'numérica' AS feature_type, reference_missing_rate, current_missing_rate, psi,
    ks_p_value AS secondary_value, drift_detected
FROM {numeric_drift}
UNION ALL
SELECT column_name, 'categórica/texto', reference_missing_rate, current_missing_rate, psi, tvd, drift_detected
FROM {category_drift}
