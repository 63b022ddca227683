-- The watch reports of the 90-day window.
SELECT user_id, title_ids, watch_day, landed_at
FROM watch_history
WHERE watch_day BETWEEN DATE '2025-04-02' AND DATE '2025-06-30'
