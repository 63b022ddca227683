-- Each distinct view counted in its 15 windows.
-- uses: stream_watch_ingest, title_topics
SELECT tag, watch_day + later::INTEGER AS window_end, count(*) AS views
FROM (
    SELECT name AS tag, watch_day, unnest(range(15)) AS later
    FROM stream_watch_ingest JOIN title_topics USING (title_id) WHERE kind = 'tag'
)
GROUP BY ALL
