SELECT row_no, variable, value AS raw_value, (value - median) / if(iqr = 0, 1, iqr) AS robust_value,
    (value - mean) / if(stddev = 0, 1, stddev) AS standard_value
FROM {review_variables} LEFT JOIN {variable_limits} USING (variable) WHERE side = 'current'
