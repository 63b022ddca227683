-- Both TF-IDF models' picks of the day.
-- uses: run_picks
SELECT model, user_id, kind, name, rank, tag_score
FROM run_picks
WHERE day = DATE '2025-06-30' AND NOT is_early AND NOT is_fallback
