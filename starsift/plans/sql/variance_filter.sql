WITH numbers AS (
    SELECT variable, coalesce(value, median(value) OVER (PARTITION BY variable), 0) AS filled
    FROM {risk_values} WHERE side = 'reference' AND variable != 'sales_drop_risk'
), cells AS (
    SELECT unnest(['product_name', 'brand', 'primary_category']) AS column_name,
        unnest([product_name, brand, primary_category]) AS value
    FROM {risk_dataset_build}
), modes AS (
    SELECT column_name, first(value ORDER BY n DESC, value) AS commonest
    FROM (SELECT column_name, value, count(value) AS n FROM cells GROUP BY column_name, value) GROUP BY column_name
), shares AS (
    SELECT column_name, coalesce(value, commonest, 'missing') AS category,
        count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
    FROM cells JOIN modes USING (column_name) GROUP BY column_name, category
), variances AS (
    SELECT variable AS column_name, NULL::VARCHAR AS category, var_pop(filled) AS variance FROM numbers
    GROUP BY variable
    UNION ALL
    SELECT column_name, category, share * (1 - share) FROM shares
)
SELECT *, variance > 0.01 AS selected, if(selected, 'Seleccionada', 'Eliminada por baja varianza') AS decision
FROM variances
