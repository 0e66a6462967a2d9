-- Each side's product-months with their helpfulness pressure and the history's threshold.
WITH pressures AS (
    SELECT *, coalesce(monthly_negative_rate, 0) * ln(1 + greatest(monthly_avg_helpful, -0.99999)) AS pressure
    FROM {panel_by_side}
)
SELECT *, (SELECT quantile_cont(pressure, 0.75) FROM pressures WHERE side = 'reference') AS threshold FROM pressures
