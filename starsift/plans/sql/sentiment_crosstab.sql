SELECT * EXCLUDE (total_reviews),
    printf('%d (%.1f%%)', review_count, round_even(1000 * review_count / total_reviews, 0) / 10) AS cell_text
FROM {sentiment_cells}
