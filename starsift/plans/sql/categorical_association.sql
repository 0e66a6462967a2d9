WITH filled AS (
    SELECT coalesce(brand, 'missing') AS brand, coalesce(manufacturer, 'missing') AS manufacturer,
        coalesce(username, 'unknown') AS username
    FROM reviews
), pairs AS (
    SELECT unnest(['brand', 'brand', 'manufacturer']) AS column_a,
        unnest(['manufacturer', 'username', 'username']) AS column_b,
        unnest([brand, brand, manufacturer]) AS a, unnest([manufacturer, username, username]) AS b
    FROM filled
), cells AS (
    SELECT column_a, column_b, a, b, count(*) AS observed,
        sum(observed) OVER (PARTITION BY column_a, column_b, a)
            * sum(observed) OVER (PARTITION BY column_a, column_b, b)
            / sum(observed) OVER (PARTITION BY column_a, column_b) AS expected,
        sum(observed) OVER (PARTITION BY column_a, column_b, a) AS total_a,
        sum(observed) OVER (PARTITION BY column_a, column_b, b) AS total_b,
        (sum(observed) OVER (PARTITION BY column_a, column_b))::DOUBLE AS n
    FROM pairs GROUP BY column_a, column_b, a, b
), tested AS (
    SELECT column_a, column_b, n, count(DISTINCT a) AS r, count(DISTINCT b) AS k,
        -- An empty cell adds its expected count, and all expected counts add up to n.
        if(r = 2 AND k = 2,
            max(pow(greatest(abs(observed - expected) - 0.5, 0), 2) * pow(n, 3)
                / (total_a * (n - total_a) * total_b * (n - total_b))),
            sum(pow(observed - expected, 2) / expected) + n - sum(expected)) AS chi_square,
        100 * sum(if(lower(regexp_replace(a, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'))
            = lower(regexp_replace(b, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')), observed, 0)) / n
                AS match_pct,
        least(r - pow(r - 1, 2) / (n - 1), k - pow(k - 1, 2) / (n - 1)) - 1 AS divisor
    FROM cells GROUP BY column_a, column_b, n
)
SELECT column_a, column_b, r AS levels_a, k AS levels_b, chi_square,
    if(n >= 2 AND divisor > 0, sqrt(greatest(0, chi_square / n - (r - 1) * (k - 1) / (n - 1)) / divisor), NULL)
        AS cramers_v,
    match_pct
FROM tested
