-- Both TF-IDF models on three days.
-- uses: run_topics
SELECT * EXCLUDE (is_early, is_fallback) FROM run_topics WHERE NOT is_early AND NOT is_fallback
