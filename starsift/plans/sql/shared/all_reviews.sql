-- The history (side reference) and the recent reviews (side current) with their derived columns.
WITH both_sides AS (
    SELECT 'reference' AS side, * EXCLUDE (did_purchase) REPLACE (review_id::VARCHAR AS review_id) FROM reviews
    UNION ALL BY NAME
    SELECT 'current' AS side, * EXCLUDE (review_channel) REPLACE (review_id::VARCHAR AS review_id) FROM recent_reviews
), dated AS (
    SELECT *, (SELECT moment FROM {iso_timestamp}) AS review_ts
    FROM (SELECT *, review_date AS date_text FROM both_sides)
)
SELECT * EXCLUDE (date_text),
    strftime(review_ts, '%Y-%m') AS year_month,
    length(coalesce(review_text, ''))::INT AS review_length_chars,
    len(regexp_extract_all(coalesce(review_text, ''), '[^\t-\r\x{85}\pZ]+'))::INT AS review_length_words,
    len(regexp_extract_all(concat(review_title, ' ', review_text), '[^\t-\r\x{85}\pZ]+'))::INT AS full_text_words,
    CASE WHEN review_rating IN (1, 2) THEN 'Negativo' WHEN review_rating = 3 THEN 'Neutral'
         WHEN review_rating IN (4, 5) THEN 'Positivo' END AS sentiment,
    CASE WHEN review_rating IN (1, 2) THEN 0 WHEN review_rating = 3 THEN 1
         WHEN review_rating IN (4, 5) THEN 2 END AS sentiment_numeric
FROM dated
