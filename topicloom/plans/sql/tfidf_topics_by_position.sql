-- TF-IDF topics with each tag weighted by the value at its position in the vector.
-- uses: user_tag_scores, user_top_people, min_title_users, idf_alignment_audit, topic_columns
WITH picked AS (
    SELECT user_id, tag AS name, tf * idf_by_position AS points
    FROM user_tag_scores JOIN idf_alignment_audit USING (tag)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY points DESC, tag) <= 8
    UNION ALL
    SELECT user_id, person, 1.0 FROM user_top_people
)
SELECT tag_id, user_id, tag_name, round(points, 4) AS tag_score, type, category, parent_id,
       'TF-IDF' AS model, 'v1' AS version
FROM picked SEMI JOIN min_title_users USING (user_id) JOIN topic_columns ON name = tag_name
