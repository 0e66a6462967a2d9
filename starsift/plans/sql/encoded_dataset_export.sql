WITH panel AS {product_month_panel}, cells AS (
    SELECT unnest(['year_month', 'brand', 'primary_category']) AS name,
        unnest([year_month, brand, primary_category]) AS value
    FROM panel
), modes AS (
    SELECT name, first(value ORDER BY n DESC, value) AS value
    FROM (SELECT name, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL) GROUP BY name
), filled AS (
    SELECT product_name, year_month, negative_reviews, neutral_reviews, positive_reviews,
        coalesce(year_month, (SELECT value FROM modes WHERE name = 'year_month'), 'missing') AS month_level,
        coalesce(panel.brand, (SELECT value FROM modes WHERE name = 'brand'), 'missing') AS brand_level,
        coalesce(panel.primary_category, (SELECT value FROM modes WHERE name = 'primary_category'), 'missing')
            AS category_level
    FROM panel JOIN {product_features_build} product USING (product_name)
)
SELECT product_name, year_month,
    ['product_name_' || product_name, 'year_month_' || month_level, 'brand_' || brand_level,
        'primary_category_' || category_level] AS active_features,
    (SELECT count(DISTINCT product_name) + count(DISTINCT month_level) + count(DISTINCT brand_level)
        + count(DISTINCT category_level) FROM filled) AS feature_count,
    TRY_CAST(month_level[1:4] AS INT) AS review_year,
    (sum(negative_reviews) OVER same_year)::BIGINT AS total_negative_reviews,
    (sum(neutral_reviews) OVER same_year)::BIGINT AS total_neutral_reviews,
    (sum(positive_reviews) OVER same_year)::BIGINT AS total_positive_reviews
FROM filled WINDOW same_year AS (PARTITION BY month_level[1:4])
