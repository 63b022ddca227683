-- The ten tags most often picked together with each tag.
-- uses: tfidf_picks
WITH picked AS (
    SELECT user_id, name, count(*) OVER (PARTITION BY name) AS users FROM tfidf_picks WHERE kind = 'tag'
), together AS (
    SELECT a.name AS tag, b.name AS related_tag, count(*) AS shared_users,
           count(*) / (a.users + b.users - count(*)) AS overlap
    FROM picked a JOIN picked b ON a.user_id = b.user_id AND a.name <> b.name
    GROUP BY a.name, b.name, a.users, b.users
)
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY overlap DESC, shared_users DESC,
       related_tag)::INTEGER AS related_rank,
       related_tag, shared_users, overlap
FROM together
QUALIFY related_rank <= 10
