SELECT row_no, coalesce(sentiment, 'Sin clasificar') AS sentiment, sentiment_numeric,
    CASE WHEN review_rating IN (1, 2, 3) THEN 'No positivo' WHEN review_rating IN (4, 5) THEN 'Positivo' END
        AS binary_sentiment,
    num_helpful / nullif(review_length_words, 0) AS helpful_per_word
FROM {past_reviews}
