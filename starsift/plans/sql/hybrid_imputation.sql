WITH fills AS {learned_fills}, paired AS (
    SELECT *,
        (SELECT fill_number FROM fills WHERE column_name = 'review_rating') AS rating_fill,
        (SELECT fill_number FROM fills WHERE column_name = 'num_helpful') AS votes_fill,
        (SELECT fill_text FROM fills WHERE column_name = 'brand') AS brand_fill,
        (SELECT fill_text FROM fills WHERE column_name = 'primary_category') AS category_fill,
        (SELECT fill_text FROM fills WHERE column_name = 'username') AS user_fill
    FROM recent_reviews
)
SELECT row_no, coalesce(review_rating, rating_fill) AS review_rating, coalesce(num_helpful, votes_fill) AS num_helpful,
    coalesce(brand, brand_fill) AS brand, coalesce(primary_category, category_fill) AS primary_category,
    coalesce(username, user_fill) AS username,
    if(rating_fill IS NULL, NULL, (review_rating IS NULL)::INT) AS review_rating_is_null,
    if(votes_fill IS NULL, NULL, (num_helpful IS NULL)::INT) AS num_helpful_is_null,
    if(brand_fill IS NULL, NULL, (brand IS NULL)::INT) AS brand_is_null,
    if(category_fill IS NULL, NULL, (primary_category IS NULL)::INT) AS primary_category_is_null,
    if(user_fill IS NULL, NULL, (username IS NULL)::INT) AS username_is_null
FROM paired
