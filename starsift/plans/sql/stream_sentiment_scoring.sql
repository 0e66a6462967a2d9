SELECT product_name, prediction, count(*) AS review_count, avg(probability) AS mean_probability
FROM {sentiment_naive_bayes} JOIN recent_reviews USING (row_no) GROUP BY product_name, prediction
