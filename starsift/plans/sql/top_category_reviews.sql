SELECT row_no, primary_category, review_rating FROM reviews
WHERE primary_category IN (SELECT primary_category FROM {top_category_sentiment})
