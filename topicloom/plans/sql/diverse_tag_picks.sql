-- Each served viewer's eight best tags, with at most two under one broader topic.
-- uses: user_tag_scores, min_title_users
WITH families AS (
    SELECT topic_name AS tag, coalesce(parent_id, topic_id) AS family
    FROM topics WHERE topic_type = 'L2-tag' AND published_count > 10
    QUALIFY row_number() OVER (PARTITION BY topic_name ORDER BY topic_id) = 1
), varied AS (
    SELECT user_id, tag, tf, score
    FROM user_tag_scores SEMI JOIN min_title_users USING (user_id) JOIN families USING (tag)
    QUALIFY row_number() OVER (PARTITION BY user_id, family ORDER BY score DESC, tag) <= 2
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, tag)::INTEGER AS tag_rank,
       tag, tf, round(score, 4) AS tag_score
FROM varied
QUALIFY tag_rank <= 8
