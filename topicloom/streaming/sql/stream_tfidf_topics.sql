-- The stream ends with the daily job's rows.
-- uses: tfidf_topics
SELECT * FROM tfidf_topics
