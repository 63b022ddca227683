-- The eight tags and two people with the most recent viewers.
-- uses: user_titles, title_topics
SELECT kind, name, count(DISTINCT user_id) AS reach
FROM user_titles JOIN title_topics USING (title_id)
WHERE is_recent
GROUP BY kind, name
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY reach DESC, name) <= CASE kind WHEN 'tag' THEN 8 ELSE 2 END
