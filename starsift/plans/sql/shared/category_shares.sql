-- Aligned shares of the outer query's compared_texts (period, column_name, side, category).
SELECT period, column_name, coalesce(category, '__MISSING__') AS level,
    count(*) FILTER (side = 'reference') AS reference_count, count(*) FILTER (side = 'current') AS current_count,
    reference_count / greatest(sum(reference_count) OVER (PARTITION BY period, column_name), 1) AS reference_share,
    current_count / greatest(sum(current_count) OVER (PARTITION BY period, column_name), 1) AS current_share
FROM compared_texts GROUP BY period, column_name, level
