-- Viewers with at least two usable titles.
-- uses: user_content
SELECT user_id, count(DISTINCT title_id) AS usable_titles, bool_or(is_recent) AS has_recent
FROM user_content
GROUP BY user_id
HAVING usable_titles >= 2
