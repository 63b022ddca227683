-- Each topic's audience and its 100 keenest viewers.
-- uses: user_titles, title_topics, min_title_users
WITH counted AS (
    SELECT kind, name, user_id, sum(pairings)::BIGINT AS tf
    FROM user_titles SEMI JOIN min_title_users USING (user_id) JOIN title_topics USING (title_id)
    GROUP BY kind, name, user_id
)
SELECT kind, name, row_number() OVER (PARTITION BY kind, name ORDER BY tf DESC, user_id)::INTEGER AS user_rank,
       user_id, tf, count(*) OVER (PARTITION BY kind, name) AS audience
FROM counted
QUALIFY user_rank <= 100
