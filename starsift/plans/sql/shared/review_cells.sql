-- Every cell of both review tables as text, with its column's stored type.
SELECT 'reference' AS side, row_no, column_name, cell[1] AS kind, cell[2] AS category
FROM (
    SELECT row_no, [typeof(COLUMNS(* EXCLUDE (row_no))), COLUMNS(* EXCLUDE (row_no))::VARCHAR] FROM reviews
) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'current', row_no, column_name, cell[1], cell[2]
FROM (
    SELECT row_no, [typeof(COLUMNS(* EXCLUDE (row_no))), COLUMNS(* EXCLUDE (row_no))::VARCHAR] FROM recent_reviews
) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
