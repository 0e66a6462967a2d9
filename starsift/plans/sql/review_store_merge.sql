WITH history AS (SELECT 'reviews' AS export_name, * FROM reviews),
batch AS (SELECT 'recent_reviews' AS export_name, * REPLACE (review_id::VARCHAR AS review_id) FROM recent_reviews),
sent AS (
    SELECT *, to_json(struct_pack(*COLUMNS(* EXCLUDE (export_name, row_no, did_purchase, review_channel)))) AS shared
    FROM (FROM history UNION ALL BY NAME FROM batch)),
stored AS (
    FROM sent QUALIFY export_name = 'reviews' OR NOT bool_or(export_name = 'reviews') OVER (PARTITION BY shared))
SELECT export_name, row_no, strftime(review_ts, '%Y-%m') AS year_month, product_name, review_date, review_rating,
    review_text, review_id, did_purchase, review_channel
FROM (SELECT *, (SELECT moment FROM {iso_timestamp}) AS review_ts FROM (SELECT *, review_date AS date_text FROM stored))
