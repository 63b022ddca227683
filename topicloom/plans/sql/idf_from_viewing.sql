-- Tag weights with the viewers as documents.
-- uses: user_tag_scores
SELECT tag, count(*) AS viewers, (SELECT count(DISTINCT user_id) FROM user_tag_scores) AS all_viewers,
       round(ln((1 + (SELECT count(DISTINCT user_id) FROM user_tag_scores)) / (1 + count(*))), 4) AS idf
FROM user_tag_scores
GROUP BY tag
