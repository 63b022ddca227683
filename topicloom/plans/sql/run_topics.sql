-- The picks of every run with their topics attached.
-- uses: run_picks, topic_columns
SELECT tag_id, user_id, tag_name, tag_score, type, category, parent_id, model, 'v1' AS version, day, is_early,
       is_fallback
FROM run_picks JOIN topic_columns ON name = tag_name
