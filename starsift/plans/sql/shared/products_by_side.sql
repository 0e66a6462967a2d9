-- The product features of each side.
WITH totals AS (
    SELECT side, product_name, count(review_rating) AS total_reviews, avg(review_rating) AS avg_rating,
        min(review_rating) AS min_rating, max(review_rating) AS max_rating,
        count(*) FILTER (review_rating <= 2) AS negative_reviews,
        count(*) FILTER (review_rating = 3) AS neutral_reviews,
        count(*) FILTER (review_rating >= 4) AS positive_reviews,
        count(*) FILTER (NOT do_recommend) AS not_recommended_count,
        avg(coalesce(num_helpful, 0)) AS avg_helpful_votes, sum(coalesce(num_helpful, 0)) AS total_helpful_votes,
        avg(full_text_words) AS avg_review_length_words,
        min(review_ts) AS first_review_date, max(review_ts) AS last_review_date,
        first(brand ORDER BY row_no) AS brand, first(primary_category ORDER BY row_no) AS primary_category
    FROM {all_reviews} WHERE product_name IS NOT NULL GROUP BY side, product_name
)
SELECT *,
    negative_reviews / nullif(total_reviews, 0) AS negative_review_rate,
    positive_reviews / nullif(total_reviews, 0) AS positive_review_rate,
    not_recommended_count / nullif(total_reviews, 0) AS not_recommended_rate,
    date_sub('day', first_review_date, last_review_date) AS review_period_days,
    total_reviews / nullif(review_period_days, 0) AS review_frequency
FROM totals
