SELECT row_no, product_name,
    coalesce(list(variable ORDER BY variable) FILTER (breaks_iqr), []) AS iqr_variables,
    coalesce(list(variable ORDER BY variable) FILTER (breaks_zscore), []) AS zscore_variables,
    bool_or(breaks_iqr) AS has_iqr_outlier
FROM {judged_values} WHERE breaks_iqr OR breaks_zscore GROUP BY row_no, product_name
