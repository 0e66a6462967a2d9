SELECT product_name, year_month, monthly_reviews, monthly_avg_rating, monthly_negative_rate, rating_change,
    negative_rate_change, rolling_3m_negative_rate, declines AS sales_drop_risk
FROM {panel_by_side} WHERE side = 'reference'
