-- Each review's values for each pair of correlated variables; both null unless it has both.
WITH cells AS (
    SELECT row_no, variable, value FROM {review_variables} WHERE side = 'reference'
    UNION ALL
    SELECT row_no, 'sentiment_numeric', sentiment_numeric FROM {past_reviews}
)
SELECT a.variable AS variable_a, b.variable AS variable_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.variable < b.variable
