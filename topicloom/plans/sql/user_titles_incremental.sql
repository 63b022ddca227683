-- The window's viewing as of the night's cutoff, computed in one go.
-- uses: watch_entries
SELECT user_id, title_id, max(watch_day) AS last_day, max(watch_day) >= DATE '2025-06-16' AS is_recent
FROM watch_entries
WHERE title_id IS NOT NULL AND watch_day BETWEEN DATE '2025-04-02' AND DATE '2025-06-30'
  AND landed_at < TIMESTAMP '2025-07-01 03:00:00'
GROUP BY user_id, title_id
