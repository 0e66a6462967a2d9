WITH panel_reviews AS (SELECT * REPLACE ('both' AS side) FROM {all_reviews})
SELECT product_name, year_month, monthly_reviews, monthly_avg_rating, monthly_negative_rate, sales_drop_risk,
    NOT EXISTS (
        FROM {past_reviews} past
        WHERE past.product_name = panel.product_name AND past.year_month IS NOT DISTINCT FROM panel.year_month
    ) AS is_new
FROM {labelled_panel} panel
