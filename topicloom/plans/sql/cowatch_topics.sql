-- Those titles' scores rolled up to eight tags and two people, one name per equal sum.
-- uses: cowatch_recommend, title_topics
WITH sums AS (
    SELECT user_id, kind, name, sum(score) AS total
    FROM cowatch_recommend JOIN title_topics USING (title_id) GROUP BY user_id, kind, name
    QUALIFY row_number() OVER (PARTITION BY user_id, kind, round(total, 6) ORDER BY name) = 1
)
SELECT user_id, kind, row_number() OVER (PARTITION BY user_id, kind ORDER BY total DESC)::INTEGER AS topic_rank,
       name, total AS score
FROM sums
QUALIFY topic_rank <= CASE kind WHEN 'tag' THEN 8 ELSE 2 END
