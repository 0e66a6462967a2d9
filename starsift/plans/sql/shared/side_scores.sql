-- The overall metrics of both logs.
WITH scored AS (SELECT '' AS period, * FROM {scored_sides})
SELECT side, row_count, sum(support)::BIGINT AS evaluated_rows, row_count - evaluated_rows AS dropped_rows,
    sum(hits) / evaluated_rows AS accuracy,
    avg(precision_score) AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS macro_f1,
    sum(precision_score * support) / evaluated_rows AS weighted_precision,
    sum(recall * support) / evaluated_rows AS weighted_recall, sum(f1 * support) / evaluated_rows AS weighted_f1,
    list(label ORDER BY label) AS labels
FROM {class_scores} GROUP BY side, row_count
