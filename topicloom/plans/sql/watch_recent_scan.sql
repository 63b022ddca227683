-- The watch reports of the last 15 days.
-- uses: watch_window_scan
SELECT * FROM watch_window_scan WHERE watch_day >= DATE '2025-06-16'
