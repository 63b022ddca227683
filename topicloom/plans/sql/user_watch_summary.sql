-- Every viewer's usable titles and the models that can serve the viewer.
-- uses: watch_window_scan, user_titles, user_content, als_interactions
WITH users AS (
    SELECT DISTINCT user_id FROM watch_window_scan WHERE user_id IS NOT NULL
), counted AS (
    SELECT user_id, count(*) AS titles FROM user_titles GROUP BY user_id
), matched AS (
    SELECT user_id, list_sort(list_distinct(list(title_id))) AS ids, list_sort(list_distinct(list(title))) AS names,
           bool_or(is_recent) AS has_recent
    FROM user_content GROUP BY user_id
)
SELECT user_id, coalesce(titles, 0) AS titles, coalesce(ids, []) AS matched_ids, coalesce(names, []) AS matched_names,
       coalesce(len(ids) >= 2, false) AS tfidf_ready, coalesce(len(ids) >= 2 AND has_recent, false) AS recency_ready,
       user_id IN (SELECT user_id FROM als_interactions) AS als_ready
FROM users LEFT JOIN counted USING (user_id) LEFT JOIN matched USING (user_id)
