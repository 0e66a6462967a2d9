-- Each variable's residual is what remains after projecting out the other three, one after another.
WITH complete AS (
    -- An incomplete review is all zeros, which adds nothing to any sum.
    SELECT review_rating + num_helpful IS NOT NULL AS is_complete, unnest([0, 1, 2, 3]) AS i,
        if(is_complete, [review_rating, num_helpful, review_length_chars, review_length_words], [0, 0, 0, 0]) AS v
    FROM {past_reviews}
), rotated AS (
    SELECT i, v[i + 1] AS target, v[(i + 1) % 4 + 1] AS a, v[(i + 2) % 4 + 1] AS b, v[(i + 3) % 4 + 1] AS c
    FROM complete
), without_a AS (
    SELECT i, target,
        target - coalesce(a * sum(target * a) OVER fit / nullif(sum(a * a) OVER fit, 0), 0) AS y,
        b - coalesce(a * sum(b * a) OVER fit / nullif(sum(a * a) OVER fit, 0), 0) AS b,
        c - coalesce(a * sum(c * a) OVER fit / nullif(sum(a * a) OVER fit, 0), 0) AS c
    FROM rotated WINDOW fit AS (PARTITION BY i)
), without_b AS (
    SELECT i, target,
        y - coalesce(b * sum(y * b) OVER (PARTITION BY i) / nullif(sum(b * b) OVER (PARTITION BY i), 0), 0) AS y,
        c - coalesce(b * sum(c * b) OVER (PARTITION BY i) / nullif(sum(b * b) OVER (PARTITION BY i), 0), 0) AS c
    FROM without_a
), sums AS (
    SELECT i, (SELECT count(*) FROM complete WHERE is_complete AND i = 0) AS complete_rows,
        sum(target * target) AS total,
        sum(y * y) - coalesce(pow(sum(y * c), 2) / nullif(sum(c * c), 0), 0) AS residual
    FROM without_b GROUP BY i
)
SELECT ['review_rating', 'num_helpful', 'review_length_chars', 'review_length_words'][i + 1] AS variable, complete_rows,
    if(residual > 1e-11 * total, total / residual, NULL) AS vif,
    CASE WHEN vif IS NULL OR vif >= 10 THEN 'Multicolinealidad alta' WHEN vif >= 5 THEN 'Multicolinealidad moderada'
         ELSE 'Sin multicolinealidad relevante' END AS vif_label
FROM sums
