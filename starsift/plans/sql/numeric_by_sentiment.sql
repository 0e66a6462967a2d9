SELECT sentiment, variable, count(value) AS value_count, avg(value) AS mean, median(value) AS median,
    stddev_samp(value) AS stddev, min(value) AS minimum, max(value) AS maximum
FROM (SELECT unnest(['Negativo', 'Neutral', 'Positivo']) AS sentiment, variable FROM {variable_limits})
LEFT JOIN (FROM {review_variables} WHERE side = 'reference') USING (sentiment, variable)
GROUP BY sentiment, variable
