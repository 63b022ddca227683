-- Tag topics with more than ten published titles.
-- uses: topic_columns
SELECT * FROM topic_columns
WHERE tag_id IN (SELECT topic_id::VARCHAR FROM topics WHERE topic_type = 'L2-tag' AND published_count > 10)
