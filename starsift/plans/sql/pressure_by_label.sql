SELECT sales_drop_risk, count(*) AS product_months, avg(pressure) AS mean_pressure,
    avg((pressure - threshold > 1e-12)::INT) AS high_share
FROM {pressure_by_side} WHERE side = 'reference' GROUP BY sales_drop_risk
