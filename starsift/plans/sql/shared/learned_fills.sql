-- Per column of the history that has nulls: its median if numeric, else its most frequent value.
WITH counted AS (
    SELECT *, kind IN ('INTEGER', 'BIGINT', 'DOUBLE') AS is_number,
        count(category) OVER (PARTITION BY column_name, category) AS ties
    FROM {review_cells} WHERE side = 'reference'
)
SELECT column_name, if(is_number, coalesce(median(TRY_CAST(category AS DOUBLE)), 0), NULL) AS fill_number,
    if(is_number, NULL, coalesce(first(category ORDER BY ties DESC, category), 'missing')) AS fill_text
FROM counted GROUP BY column_name, is_number HAVING count(category) < count(*)
