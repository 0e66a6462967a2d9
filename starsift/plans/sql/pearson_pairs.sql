SELECT variable_a, variable_b, count(x) AS pair_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation,
    CASE WHEN abs(correlation) >= 0.8 THEN 'Muy fuerte' WHEN abs(correlation) >= 0.6 THEN 'Fuerte'
         WHEN abs(correlation) >= 0.4 THEN 'Moderada' WHEN abs(correlation) >= 0.2 THEN 'Débil'
         ELSE 'Muy débil o nula' END AS strength,
    coalesce(abs(correlation) >= 0.7, false) AS is_high
FROM {variable_pairs} GROUP BY variable_a, variable_b
