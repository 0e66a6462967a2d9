-- One row per side, product-month and numeric column of the risk dataset.
FROM (
    SELECT side, COLUMNS(* EXCLUDE (side, product_name, year_month, brand, primary_category, year_month_date,
        first_review_date, last_review_date))::DOUBLE
    FROM {risk_by_side}
) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (side))))
