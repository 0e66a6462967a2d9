-- The UTC moment of the outer query's date_text, or null if it is not ISO 8601.
SELECT make_timestamp(epoch_us(TRY_CAST(CASE
    WHEN date_text LIKE '0000%' THEN NULL
    WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN date_text || 'T00:00:00Z'
    WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?') THEN date_text || 'Z'
    WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)') THEN date_text
END AS TIMESTAMPTZ))) AS moment
