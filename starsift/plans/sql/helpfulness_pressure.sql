SELECT if(side = 'reference', 'train', 'new') AS dataset, product_name, year_month,
    pressure AS negative_helpfulness_pressure, threshold,
    if(pressure - threshold > 1e-12, 1, 0) AS high_negative_helpfulness_pressure
FROM {pressure_by_side}
