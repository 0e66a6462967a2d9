-- The risk dataset of each side.
SELECT panel.* EXCLUDE (rating_change, negative_rate_change, rolling_3m_negative_rate, monthly_avg_rating, declines,
        sales_drop_risk),
    product.* EXCLUDE (side, product_name, brand, primary_category), sales_drop_risk
FROM {panel_by_side} panel JOIN {products_by_side} product USING (side, product_name)
