SELECT sentiment, count(*) AS review_count, 100 * review_count / sum(review_count) OVER () AS share_pct,
    sum(review_count) OVER () / (review_count * count(*) OVER ()) AS class_weight,
    sentiment = first_value(sentiment) OVER (ORDER BY review_count DESC, sentiment) AS is_majority,
    sentiment = first_value(sentiment) OVER (ORDER BY review_count, sentiment) AS is_minority,
    max(review_count) OVER () / min(review_count) OVER () AS imbalance_ratio,
    CASE WHEN imbalance_ratio < 2 THEN 'Balance aceptable' WHEN imbalance_ratio < 5 THEN 'Desbalance moderado'
         WHEN imbalance_ratio < 10 THEN 'Desbalance alto' ELSE 'Desbalance severo' END AS imbalance_level
FROM {past_reviews} WHERE sentiment IS NOT NULL GROUP BY sentiment
