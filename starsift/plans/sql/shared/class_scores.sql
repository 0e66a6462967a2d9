-- Per period, side and label of the outer query's scored rows: support, precision, recall and F1.
WITH labels AS (
    SELECT DISTINCT * FROM (SELECT period, unnest([target_label, predicted_label]) AS label FROM scored)
    WHERE label IS NOT NULL
), tallies AS (
    SELECT period, side, label, count(*) AS row_count,
        count(predicted_label) FILTER (target_label = label) AS support,
        count(*) FILTER (target_label = label AND predicted_label = label) AS hits,
        hits / greatest(count(target_label) FILTER (predicted_label = label), 1) AS precision_score,
        hits / greatest(support, 1) AS recall
    FROM scored JOIN labels USING (period) GROUP BY period, side, label
)
SELECT *, if(hits = 0, 0, 2 * precision_score * recall / (precision_score + recall)) AS f1 FROM tallies
