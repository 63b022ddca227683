-- Actor and director topics.
-- uses: topic_columns
SELECT * FROM topic_columns WHERE type IN ('Actor', 'Director')
