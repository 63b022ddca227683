-- Every topic as it is published, with the usable titles that carry its name.
-- uses: topic_columns, title_topics
WITH carriers AS (SELECT name, count(DISTINCT title_id) AS titles FROM title_topics GROUP BY name)
SELECT topic_columns.*, coalesce(carriers.titles, 0) AS titles
FROM topic_columns LEFT JOIN carriers ON name = tag_name
