-- Each day's reports by their fate.
WITH fates AS (
    SELECT watch_day,
           CASE WHEN user_id IS NULL THEN 'no_user'
                WHEN coalesce(list_count(title_ids), 0) = 0 THEN 'no_titles'
                WHEN row_number() OVER (PARTITION BY user_id, watch_day, title_ids ORDER BY landed_at) > 1
                THEN 'duplicate'
                ELSE 'stored' END AS fate
    FROM watch_history
)
SELECT watch_day, count(*) AS rows_in, count(*) FILTER (fate = 'no_user') AS no_user,
       count(*) FILTER (fate = 'no_titles') AS no_titles, count(*) FILTER (fate = 'duplicate') AS duplicates,
       count(*) FILTER (fate = 'stored') AS stored
FROM fates
GROUP BY watch_day
