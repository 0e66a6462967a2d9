-- The review cells and the three measures of the text.
FROM {review_cells}
UNION ALL
SELECT side, row_no, unnest(['review_text_char_count', 'review_text_word_count', 'review_text_empty']), 'INTEGER',
    unnest([review_length_chars, review_length_words, (review_length_words = 0)::INT]::VARCHAR[])
FROM {all_reviews}
