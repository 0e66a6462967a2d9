WITH segmented AS (
    SELECT sentiment, CASE WHEN review_length_words <= 10 THEN 1 WHEN review_length_words <= 30 THEN 2
        WHEN review_length_words <= 75 THEN 3 ELSE 4 END AS segment_order
    FROM {past_reviews} WHERE sentiment IS NOT NULL AND review_length_words > 0
)
SELECT ['Muy corta', 'Corta', 'Media', 'Larga'][segment_order] AS segment, segment_order, count(*) AS review_count,
    100 * avg((sentiment = 'Negativo')::INT) AS negative_pct, 100 * avg((sentiment = 'Neutral')::INT) AS neutral_pct,
    100 * avg((sentiment = 'Positivo')::INT) AS positive_pct
FROM segmented GROUP BY segment_order
