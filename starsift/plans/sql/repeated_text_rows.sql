SELECT row_no, product_name, review_rating, review_title, review_text,
    count(*) OVER (PARTITION BY review_text) AS occurrences,
    coalesce(review_text = (
        SELECT review_text FROM reviews WHERE review_text IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    ), false) AS is_most_repeated
FROM reviews QUALIFY occurrences > 1
