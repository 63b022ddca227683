-- Tag counts rolled up the hierarchy.
-- uses: user_tag_scores
WITH RECURSIVE reached(tag, ancestor_id) AS (
    SELECT topic_name, parent_id FROM topics WHERE topic_type = 'L2-tag' AND published_count > 10
    UNION
    SELECT tag, parent_id FROM reached JOIN topics ON topic_id = ancestor_id
)
SELECT user_id, ancestor_id, topic_name AS ancestor_name, topic_type AS ancestor_type, count(*) AS tags,
       sum(tf)::BIGINT AS tf
FROM user_tag_scores JOIN reached USING (tag) JOIN topics ON topic_id = ancestor_id
GROUP BY user_id, ancestor_id, topic_name, topic_type
