SELECT row_no, review_ts, year(review_ts)::INT AS review_year, month(review_ts)::INT AS review_month,
    quarter(review_ts)::INT AS review_quarter, year_month, coalesce(num_helpful, 0) AS num_helpful,
    concat(review_title, ' ', review_text) AS review_full_text, length(review_full_text)::INT AS review_length_chars,
    full_text_words AS review_length_words,
    if(review_rating <= 2, 1, 0) AS is_negative_review, if(review_rating = 3, 1, 0) AS is_neutral_review,
    if(review_rating >= 4, 1, 0) AS is_positive_review, if(NOT do_recommend, 1, 0) AS not_recommended
FROM {past_reviews}
