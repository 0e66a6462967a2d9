SELECT primary_category, (row_number() OVER (ORDER BY count(*) DESC, primary_category))::INT AS category_rank,
    count(*) AS review_count, count(sentiment) AS classified_count,
    100 * avg((sentiment = 'Negativo')::INT) AS negative_pct, 100 * avg((sentiment = 'Neutral')::INT) AS neutral_pct,
    100 * avg((sentiment = 'Positivo')::INT) AS positive_pct
FROM {past_reviews} WHERE primary_category IS NOT NULL GROUP BY primary_category QUALIFY category_rank <= 5
