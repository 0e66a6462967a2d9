WITH uses AS (
    SELECT row_no, documents,
        unnest(tokens || [tokens[i] || ' ' || tokens[i + 1] FOR i IN range(1, len(tokens))]) AS term
    FROM {training_tokens}
), counts AS (
    SELECT row_no, term, count(*) AS term_count, count(*) OVER (PARTITION BY term) AS doc_count,
        term_count * (ln((1 + documents) / (1 + doc_count)) + 1) AS raw
    FROM uses GROUP BY row_no, term, documents
)
SELECT row_no, term, term_count, doc_count, raw / sqrt(sum(raw * raw) OVER (PARTITION BY row_no)) AS weight FROM counts
