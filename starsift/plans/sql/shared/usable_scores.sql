-- The logged risk probabilities that can be evaluated.
SELECT * FROM risk_scores WHERE outcome IN (0, 1) AND probability IS NOT NULL
