-- The labelled texts as lists of tokens.
SELECT row_no, sentiment, regexp_extract_all(lower(review_text), '[\pL\pN_]{2,}') AS tokens,
    count(*) OVER () AS documents
FROM labelled_texts WHERE review_text IS NOT NULL AND sentiment IS NOT NULL
