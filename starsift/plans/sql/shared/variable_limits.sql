-- Each numeric variable's quartiles, mean and population deviation in the history.
SELECT variable, quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
    q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence,
    avg(value) AS mean, stddev_pop(value) AS stddev
FROM {review_variables} WHERE side = 'reference' GROUP BY variable
