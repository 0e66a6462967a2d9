SELECT column_name, sentiment,
    (row_number() OVER (PARTITION BY column_name, sentiment ORDER BY share_pct DESC, category))::INT AS share_rank,
    category, total_reviews, share_pct
FROM {sentiment_cells} WHERE sentiment != 'Neutral' AND total_reviews >= 20 QUALIFY share_rank <= 10
