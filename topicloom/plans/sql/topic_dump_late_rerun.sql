-- TF-IDF from all rows beside the recency model from the rows that met the cutoff.
-- uses: run_topics
SELECT * EXCLUDE (is_early, is_fallback) FROM run_topics
WHERE day = DATE '2025-06-30' AND NOT is_fallback AND is_early = (model = 'Recency TF-IDF')
