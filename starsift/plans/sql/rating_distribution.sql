SELECT review_rating, count(*) AS review_count, 100 * review_count / sum(review_count) OVER () AS share_pct
FROM reviews WHERE review_rating IS NOT NULL GROUP BY review_rating
