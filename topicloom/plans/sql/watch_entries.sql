-- Every list entry of a known user, on any day. Null entries and repeats stay.
SELECT user_id, unnest(title_ids) AS title_id, watch_day, landed_at
FROM watch_history
WHERE user_id IS NOT NULL
