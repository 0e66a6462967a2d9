SELECT product_name, year_month, monthly_reviews, monthly_avg_rating, monthly_negative_reviews,
    monthly_positive_reviews, monthly_not_recommended, monthly_negative_rate, monthly_avg_helpful
FROM {product_month_panel}
