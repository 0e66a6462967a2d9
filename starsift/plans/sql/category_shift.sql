WITH compared_texts AS (
    SELECT '' AS period, column_name, side, category FROM {review_cells}
    WHERE column_name IN ('product_name', 'brand', 'primary_category', 'username')
)
SELECT column_name, level AS category, reference_count, current_count, reference_share, current_share,
    reference_count = 0 AS is_new,
    reference_count > 0 AND row_number() OVER (PARTITION BY column_name ORDER BY reference_count DESC, level) = 1
        AS is_reference_top,
    current_count > 0 AND row_number() OVER (PARTITION BY column_name ORDER BY current_count DESC, level) = 1
        AS is_current_top
FROM {category_shares}
