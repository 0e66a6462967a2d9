SELECT row_no, product_name, review_text, review_rating, review_date, username, count(*) OVER same AS copies
FROM reviews WINDOW same AS (PARTITION BY product_name, review_text, review_rating)
QUALIFY row_no = min(row_no) OVER same
