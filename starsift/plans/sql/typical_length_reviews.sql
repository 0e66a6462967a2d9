SELECT row_no, review_length_words, sentiment FROM {past_reviews}
QUALIFY review_length_words <= round(quantile_cont(review_length_words, 0.95) OVER (), 9)
