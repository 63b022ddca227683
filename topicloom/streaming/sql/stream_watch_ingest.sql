-- Each viewer and title once per day.
-- uses: watch_entries
SELECT DISTINCT watch_day, user_id, title_id FROM watch_entries WHERE title_id IS NOT NULL
