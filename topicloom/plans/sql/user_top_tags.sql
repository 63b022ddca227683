-- Every viewer's 15 best tags.
-- uses: user_tag_scores
SELECT user_id, tag_rank, tag, tf, round(score, 4) AS tag_score FROM user_tag_scores WHERE tag_rank <= 15
