-- The popular topics for viewers with fewer than two usable titles.
-- uses: watch_window_scan, min_title_users, popular_topics, topic_columns
WITH cold AS (
    SELECT DISTINCT user_id, unnest((SELECT list({'kind': kind, 'name': name, 'reach': reach})
           FROM popular_topics)) AS pick
    FROM watch_window_scan ANTI JOIN min_title_users USING (user_id)
    WHERE user_id IS NOT NULL
)
SELECT tag_id, user_id, tag_name, pick.reach::DOUBLE AS tag_score, type, category, parent_id, 'Popular' AS model,
       'v1' AS version
FROM cold JOIN topic_columns ON pick.name = tag_name
