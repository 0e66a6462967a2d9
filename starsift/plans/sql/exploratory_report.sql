SELECT count(*) AS row_count, count(DISTINCT product_name) AS product_count,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM reviews)) AS duplicate_rows,
    min(review_ts) AS first_review_date, max(review_ts) AS last_review_date,
    count(*) FILTER (sentiment = 'Negativo') AS negative_reviews,
    count(*) FILTER (sentiment = 'Neutral') AS neutral_reviews,
    count(*) FILTER (sentiment = 'Positivo') AS positive_reviews,
    avg(review_rating) AS avg_rating, avg(review_length_words) AS avg_length_words,
    (SELECT count(*) FROM {outlier_reviews} WHERE has_iqr_outlier) AS outlier_reviews
FROM {past_reviews}
