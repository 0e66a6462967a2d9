SELECT brand, manufacturer, count(*) AS review_count,
    100 * review_count / sum(review_count) OVER (PARTITION BY brand) AS share_pct
FROM reviews GROUP BY brand, manufacturer
