-- Tags by the growth of their audience.
-- uses: watch_entries, title_topics
WITH viewers AS (
    SELECT name AS tag, user_id, bool_or(watch_day >= DATE '2025-06-16') AS recent,
           bool_or(watch_day < DATE '2025-06-16') AS earlier
    FROM watch_entries JOIN title_topics USING (title_id)
    WHERE kind = 'tag' AND watch_day BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
    GROUP BY name, user_id
), counted AS (
    SELECT tag, count(*) FILTER (recent) AS recent_viewers, count(*) FILTER (earlier) AS earlier_viewers,
           count(*) FILTER (recent AND NOT earlier) AS new_viewers,
           (recent_viewers + 1) / (earlier_viewers + 1) AS growth
    FROM viewers GROUP BY tag
)
SELECT *, row_number() OVER (ORDER BY growth DESC, recent_viewers DESC, tag)::INTEGER AS trend_rank FROM counted
