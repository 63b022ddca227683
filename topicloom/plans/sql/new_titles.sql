-- What viewers watched in the following week and not in the window.
-- uses: watch_entries, user_titles
SELECT user_id, title_id FROM watch_entries
WHERE title_id IS NOT NULL AND watch_day BETWEEN DATE '2025-07-01' AND DATE '2025-07-07'
EXCEPT
SELECT user_id, title_id FROM user_titles
