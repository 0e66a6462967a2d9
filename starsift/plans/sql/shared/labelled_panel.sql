-- The product-month panel of the outer query's panel_reviews, per side, with both labels.
WITH months AS (
    SELECT side, product_name, year_month, count(review_rating) AS monthly_reviews,
        avg(review_rating) AS monthly_avg_rating,
        count(*) FILTER (review_rating <= 2) AS monthly_negative_reviews,
        count(*) FILTER (review_rating >= 4) AS monthly_positive_reviews,
        count(*) FILTER (NOT do_recommend) AS monthly_not_recommended,
        avg(coalesce(num_helpful, 0)) AS monthly_avg_helpful, avg(full_text_words) AS monthly_avg_length_words
    FROM panel_reviews WHERE product_name IS NOT NULL GROUP BY side, product_name, year_month
), listings AS (
    SELECT side, product_name, first(brand ORDER BY row_no) AS brand,
        first(primary_category ORDER BY row_no) AS primary_category
    FROM panel_reviews GROUP BY side, product_name
), rates AS (
    SELECT *,
        monthly_negative_reviews / nullif(monthly_reviews, 0) AS monthly_negative_rate,
        monthly_positive_reviews / nullif(monthly_reviews, 0) AS monthly_positive_rate,
        monthly_not_recommended / nullif(monthly_reviews, 0) AS monthly_not_recommended_rate,
        (year_month || '-01')::DATE AS year_month_date
    FROM months JOIN listings USING (side, product_name)
), trends AS (
    SELECT *,
        lag(monthly_avg_rating) OVER history AS prev_month_avg_rating,
        lag(monthly_negative_rate) OVER history AS prev_month_negative_rate,
        monthly_avg_rating - prev_month_avg_rating AS rating_change,
        monthly_negative_rate - prev_month_negative_rate AS negative_rate_change,
        avg(monthly_avg_rating) OVER (history ROWS 2 PRECEDING) AS rolling_3m_avg_rating,
        avg(monthly_negative_rate) OVER (history ROWS 2 PRECEDING) AS rolling_3m_negative_rate
    FROM rates WINDOW history AS (PARTITION BY side, product_name ORDER BY year_month NULLS LAST)
), judged AS (
    SELECT *, coalesce(round(rating_change, 9) <= -0.5 OR round(negative_rate_change, 9) >= 0.10
        OR round(rolling_3m_negative_rate, 9) >= 0.15 OR round(monthly_avg_rating, 9) < 4.0, false)::INT AS declines
    FROM trends
)
SELECT *, lag(declines, 1, 0) OVER (PARTITION BY side, product_name ORDER BY year_month NULLS LAST) AS sales_drop_risk
FROM judged
