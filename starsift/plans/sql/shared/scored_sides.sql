-- Both logs of the sentiment model.
SELECT 'reference' AS side, * FROM scored_reference UNION ALL SELECT 'current', * FROM scored_current
