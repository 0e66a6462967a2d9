WITH dataset AS {risk_dataset_build}, past AS {past_reviews},
so_far AS (
    SELECT dataset.product_name, dataset.year_month, count(review_rating) AS ratings,
        avg(review_rating) AS mean_rating, min(review_rating) AS lowest, max(review_rating) AS highest,
        count(*) FILTER (review_rating <= 2) AS negatives, count(*) FILTER (review_rating = 3) AS neutrals,
        count(*) FILTER (review_rating >= 4) AS positives, count(*) FILTER (NOT do_recommend) AS refusals,
        avg(coalesce(num_helpful, 0)) AS mean_votes, sum(coalesce(num_helpful, 0)) AS votes,
        avg(full_text_words) AS mean_words, min(review_ts) AS earliest, max(review_ts) AS latest,
        first(past.brand ORDER BY row_no) AS first_brand, first(past.primary_category ORDER BY row_no) AS first_category
    FROM dataset JOIN past ON past.product_name = dataset.product_name
        AND coalesce(past.year_month, 'undated') <= coalesce(dataset.year_month, 'undated')
    GROUP BY dataset.product_name, dataset.year_month
)
SELECT dataset.* REPLACE (
    first_brand AS brand, first_category AS primary_category, ratings AS total_reviews, mean_rating AS avg_rating,
    lowest AS min_rating, highest AS max_rating, negatives AS negative_reviews, neutrals AS neutral_reviews,
    positives AS positive_reviews, refusals AS not_recommended_count, mean_votes AS avg_helpful_votes,
    votes AS total_helpful_votes, mean_words AS avg_review_length_words,
    earliest AS first_review_date, latest AS last_review_date,
    negatives / nullif(ratings, 0) AS negative_review_rate, positives / nullif(ratings, 0) AS positive_review_rate,
    refusals / nullif(ratings, 0) AS not_recommended_rate, date_sub('day', earliest, latest) AS review_period_days,
    ratings / nullif(date_sub('day', earliest, latest), 0) AS review_frequency)
FROM dataset JOIN so_far ON so_far.product_name = dataset.product_name
    AND so_far.year_month IS NOT DISTINCT FROM dataset.year_month
