WITH ranked AS (
    SELECT variable_a, variable_b,
        0 * x + (rank() OVER (pair ORDER BY x) + count(*) OVER (pair ORDER BY x)) / 2 AS rank_x,
        0 * y + (rank() OVER (pair ORDER BY y) + count(*) OVER (pair ORDER BY y)) / 2 AS rank_y
    FROM {variable_pairs} WINDOW pair AS (PARTITION BY variable_a, variable_b)
)
SELECT variable_a, variable_b, count(rank_x) AS pair_count,
    if(min(rank_x) < max(rank_x) AND min(rank_y) < max(rank_y), corr(rank_x, rank_y), NULL) AS correlation
FROM ranked GROUP BY variable_a, variable_b
