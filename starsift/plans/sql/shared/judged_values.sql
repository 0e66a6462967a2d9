-- The history's values with both outlier verdicts.
SELECT *, value < lower_fence OR value > upper_fence AS breaks_iqr, abs(value - mean) > 3 * stddev AS breaks_zscore
FROM {review_variables} JOIN {variable_limits} USING (variable) WHERE side = 'reference'
