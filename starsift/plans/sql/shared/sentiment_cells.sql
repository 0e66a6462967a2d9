-- Each sentiment's count within each category of the crossed columns, zeros included.
WITH cells AS (
    SELECT unnest(['primary_category', 'brand', 'manufacturer', 'product_name', 'do_recommend']) AS column_name,
        unnest([primary_category, brand, manufacturer, product_name, do_recommend::VARCHAR]) AS category,
        sentiment AS actual
    FROM {past_reviews} WHERE sentiment IS NOT NULL
)
SELECT column_name, category, sentiment, count(*) FILTER (actual = sentiment) AS review_count,
    count(*) AS total_reviews, 100 * review_count / total_reviews AS share_pct
FROM (SELECT *, unnest(['Negativo', 'Neutral', 'Positivo']) AS sentiment FROM cells WHERE category IS NOT NULL)
GROUP BY column_name, category, sentiment
