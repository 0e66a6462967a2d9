SELECT sentiment, (row_number() OVER (PARTITION BY sentiment ORDER BY count(*) DESC, word))::INT AS word_rank, word,
    count(*) AS occurrences, count(DISTINCT row_no) AS review_count
FROM (SELECT row_no, sentiment, unnest(regexp_extract_all(lower(review_text), '[\pL\pN]+')) AS word FROM {past_reviews})
WHERE sentiment IS NOT NULL AND word NOT IN (SELECT word FROM stop_words)
GROUP BY sentiment, word QUALIFY word_rank <= 20
