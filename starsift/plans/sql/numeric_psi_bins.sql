WITH compared_numbers AS (SELECT '' AS period, variable, side, value FROM {review_variables})
SELECT * EXCLUDE (period) FROM {numeric_bins}
