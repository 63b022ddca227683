-- The day's recency topics, idle viewers included.
-- uses: run_topics
SELECT * EXCLUDE (day, is_early, is_fallback) FROM run_topics
WHERE day = DATE '2025-06-30' AND NOT is_early AND model = 'Recency TF-IDF'
