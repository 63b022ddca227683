-- Every day of the window with its rows.
WITH calendar AS (SELECT DATE '2025-04-02' + range::INTEGER AS watch_day FROM range(90))
SELECT watch_day, count(landed_at) AS watch_rows, count(DISTINCT user_id) AS users,
       count(landed_at) FILTER (user_id IS NULL) AS null_user_rows,
       count(landed_at) FILTER (coalesce(list_count(title_ids), 0) = 0) AS empty_rows,
       count(landed_at) FILTER (landed_at >= watch_day + INTERVAL 27 HOUR) AS late_rows,
       max(landed_at::DATE - watch_day)::INTEGER AS max_delay_days
FROM calendar LEFT JOIN watch_history USING (watch_day)
GROUP BY watch_day
