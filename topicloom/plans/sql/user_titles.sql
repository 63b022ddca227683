-- Each viewer's distinct titles of the window.
-- uses: watch_entries
SELECT user_id, title_id, min(watch_day) AS first_day, max(watch_day) AS last_day,
       count(DISTINCT watch_day) AS watch_days, max(watch_day) >= DATE '2025-06-16' AS is_recent
FROM watch_entries
WHERE title_id IS NOT NULL AND watch_day BETWEEN DATE '2025-04-02' AND DATE '2025-06-30'
GROUP BY user_id, title_id
