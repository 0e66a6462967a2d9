SELECT year_month, sentiment, count(*) FILTER (actual = sentiment) AS review_count,
    100 * review_count / count(*) AS share_pct
FROM (
    SELECT year_month, past.sentiment AS actual, unnest(['Negativo', 'Neutral', 'Positivo']) AS sentiment
    FROM {past_reviews} past WHERE past.sentiment IS NOT NULL
) GROUP BY year_month, sentiment
