WITH bases AS (
    SELECT 'full_row' AS basis, count(*) AS distinct_count FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM reviews)
    UNION ALL
    SELECT 'review_text', count(*) FROM (SELECT DISTINCT review_text FROM reviews)
    UNION ALL
    SELECT 'product_text_rating', count(*) FROM (SELECT DISTINCT product_name, review_text, review_rating FROM reviews)
), sized AS (SELECT basis, (SELECT count(*) FROM reviews) AS row_count, distinct_count FROM bases)
SELECT *, row_count - distinct_count AS duplicate_count, 100 * duplicate_count / row_count AS duplicate_pct FROM sized
