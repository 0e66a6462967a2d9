WITH wide AS (
    SELECT product_name, year_month, COLUMNS(* EXCLUDE (product_name, year_month))::DOUBLE
    FROM (
        SELECT panel.* EXCLUDE (brand, primary_category, year_month_date),
            product.* EXCLUDE (product_name, brand, primary_category, first_review_date, last_review_date)
        FROM {product_month_panel} panel JOIN {product_features_build} product USING (product_name)
    )
), cells AS (
    FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (product_name, year_month))))
), imputed AS (
    SELECT product_name, year_month, feature,
        coalesce(value, median(value) OVER (PARTITION BY feature), 0) AS imputed_value
    FROM cells
    UNION ALL
    SELECT product_name, year_month, feature || '_is_null', (value IS NULL)::DOUBLE
    FROM cells WHERE feature IN (SELECT feature FROM cells WHERE value IS NULL)
), scales AS (
    SELECT feature, median(imputed_value) AS centre,
        quantile_cont(imputed_value, 0.75) - quantile_cont(imputed_value, 0.25) AS iqr
    FROM imputed GROUP BY feature
)
SELECT imputed.*, (imputed_value - centre) / if(iqr < 1e-9, 1, iqr) AS scaled_value FROM imputed JOIN scales
    USING (feature)
