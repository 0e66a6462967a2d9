WITH split AS (
    SELECT row_no, regexp_extract_all(lower(concat(review_title, ' ', review_text)), '[\pL\pN]+') AS words,
        (SELECT coalesce(list(word), []) FROM stop_words) AS stops
    FROM reviews WHERE len(regexp_extract_all(lower(review_text), '[\pL\pN]+')) >= 2
), filtered AS (SELECT *, [word FOR word IN words IF NOT list_contains(stops, word)] AS content FROM split)
SELECT row_no, array_to_string(words, ' ') AS clean_text, coalesce(array_to_string(content, ' '), '') AS content_text,
    len(words)::INT AS word_count, len(content)::INT AS content_word_count
FROM filtered
