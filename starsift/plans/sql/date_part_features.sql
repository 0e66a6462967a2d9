WITH moments AS (
    SELECT side, row_no, column_name, (SELECT moment FROM {iso_timestamp}) AS moment
    FROM (SELECT *, category AS date_text FROM {review_cells} WHERE column_name LIKE '%date%')
), learned AS (
    SELECT row_no, column_name,
        if(column_name IN (SELECT column_name FROM moments WHERE side = 'reference' AND moment IS NOT NULL), moment,
            NULL)
            AS moment
    FROM moments WHERE side = 'current'
)
PIVOT learned ON column_name IN ('date_added', 'date_updated', 'review_date', 'review_date_seen')
USING max(year(moment)::INT) AS year, max(month(moment)::INT) AS month GROUP BY row_no
