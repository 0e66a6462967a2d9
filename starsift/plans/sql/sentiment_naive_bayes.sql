WITH train AS {training_tokens}, counts AS (
    SELECT row_no, sentiment, documents, term, count(*) AS uses FROM (SELECT *, unnest(tokens) AS term FROM train)
    GROUP BY ALL
), vocabulary AS (
    SELECT term, ln((1 + max(documents)) / (1 + count(*))) + 1 AS idf FROM counts GROUP BY term
), classes AS (
    SELECT sentiment, ln(count(*) / max(documents)) AS log_prior FROM train GROUP BY sentiment
), masses AS (
    SELECT sentiment, term, uses * idf / sqrt(sum(pow(uses * idf, 2)) OVER (PARTITION BY row_no)) AS mass
    FROM counts JOIN vocabulary USING (term)
    UNION ALL
    SELECT unnest((SELECT list(sentiment) FROM classes)), term, 1 FROM vocabulary
), likelihoods AS (
    SELECT sentiment, term, ln(sum(mass) / sum(sum(mass)) OVER (PARTITION BY sentiment)) AS log_likelihood
    FROM masses GROUP BY sentiment, term
), weights AS (
    SELECT row_no, term, count(*) * idf / sqrt(sum(pow(count(*) * idf, 2)) OVER (PARTITION BY row_no)) AS weight
    FROM (SELECT row_no, unnest(regexp_extract_all(lower(review_text), '[\pL\pN_]{2,}')) AS term FROM recent_reviews)
    JOIN vocabulary USING (term) GROUP BY row_no, term, idf
), evidence AS (
    SELECT row_no, sentiment, weight * log_likelihood AS part FROM weights JOIN likelihoods USING (term)
    UNION ALL
    SELECT row_no, unnest((SELECT list(classes) FROM classes), recursive := true)
    FROM recent_reviews WHERE review_text IS NOT NULL
), scores AS (
    SELECT row_no, sentiment, sum(part) - max(sum(part)) OVER (PARTITION BY row_no) AS score FROM evidence
    GROUP BY row_no, sentiment
)
SELECT row_no, first(sentiment ORDER BY round(score, 11) DESC, sentiment) AS prediction,
    1 / sum(exp(score)) AS probability
FROM scores GROUP BY row_no
