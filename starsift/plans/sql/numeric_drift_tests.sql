WITH compared_numbers AS (SELECT '' AS period, variable, side, value FROM {review_variables})
SELECT variable, reference_count, current_count, reference_mean, current_mean, reference_median, current_median,
    ks_statistic, ks_p_value
FROM {numeric_drift}
