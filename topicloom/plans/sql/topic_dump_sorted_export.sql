-- The day's TF-IDF topics as numbered lines.
-- uses: tfidf_topics
SELECT row_number() OVER (ORDER BY user_id DESC, tag_score DESC, tag_name, tag_id) AS line_no,
       user_id, tag_name, tag_id, tag_score
FROM tfidf_topics
