FROM (
    SELECT sales_drop_risk, avg(COLUMNS(* EXCLUDE (product_name, year_month, brand, primary_category,
        year_month_date, first_review_date, last_review_date, sales_drop_risk)))
    FROM {risk_dataset_build} GROUP BY sales_drop_risk
) UNPIVOT INCLUDE NULLS (mean FOR variable IN (COLUMNS(* EXCLUDE (sales_drop_risk))))
