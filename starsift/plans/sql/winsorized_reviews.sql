WITH bounded AS (
    SELECT row_no, num_helpful, review_length_chars, review_length_words,
        quantile_cont(num_helpful, [0.01, 0.99]) OVER () AS votes,
        quantile_cont(review_length_chars, [0.01, 0.99]) OVER () AS chars,
        quantile_cont(review_length_words, [0.01, 0.99]) OVER () AS words
    FROM {past_reviews}
)
SELECT * EXCLUDE (votes, chars, words),
    if(num_helpful IS NULL, NULL, least(greatest(num_helpful, votes[1]), votes[2])) AS num_helpful_winsorized,
    least(greatest(review_length_chars, chars[1]), chars[2]) AS review_length_chars_winsorized,
    least(greatest(review_length_words, words[1]), words[2]) AS review_length_words_winsorized
FROM bounded
