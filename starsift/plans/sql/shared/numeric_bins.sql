-- PSI bins of the outer query's compared_numbers (period, variable, side, value).
WITH sorted AS (
    SELECT period, variable, list(value ORDER BY value) FILTER (side = 'reference') AS v, min(value) AS lo,
        max(value) AS hi
    FROM compared_numbers WHERE value IS NOT NULL GROUP BY period, variable HAVING count(DISTINCT side) = 2 AND lo < hi
), cuts AS (
    SELECT period, variable,
        list_sort(list_distinct([
            round(v[step // 10 + 1] + (v[(step + 9) // 10 + 1] - v[step // 10 + 1]) * (step % 10) / 10, 9)
            FOR step IN [(len(v) - 1) * decile FOR decile IN range(11)]
        ])) AS deciles,
        [round(lo + (hi - lo) * step / 10, 9) FOR step IN range(11)] AS even
    FROM sorted
), edged AS (
    SELECT period, variable, if(len(deciles) < 3, even, deciles) AS edges FROM cuts
), bins AS (
    SELECT period, variable, bin_no::INT AS bin_no, if(bin_no = 0, NULL, edges[bin_no + 1]) AS lower_edge,
        if(bin_no = len(edges) - 2, NULL, edges[bin_no + 2]) AS upper_edge
    FROM (SELECT *, unnest(range(len(edges) - 1)) AS bin_no FROM edged)
), counted AS (
    SELECT bins.*, count(*) FILTER (side = 'reference') AS reference_count,
        count(*) FILTER (side = 'current') AS current_count
    FROM bins LEFT JOIN compared_numbers n ON n.period = bins.period AND n.variable = bins.variable
        AND value >= coalesce(lower_edge, '-inf'::DOUBLE) AND value < coalesce(upper_edge, 'inf'::DOUBLE)
    GROUP BY ALL
), shares AS (
    SELECT *, (reference_count + 1e-6) / sum(reference_count + 1e-6) OVER (PARTITION BY period, variable) AS r,
        (current_count + 1e-6) / sum(current_count + 1e-6) OVER (PARTITION BY period, variable) AS c
    FROM counted
)
SELECT * EXCLUDE (r, c), (c - r) * ln(c / r) AS psi_term, sum(psi_term) OVER (PARTITION BY period, variable) AS psi
FROM shares
