-- Every viewer's three best tags of the last 15 days.
-- uses: user_tag_scores
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY recent_score DESC, tag)::INTEGER AS tag_rank,
       tag, recent_tf AS tf, round(recent_score, 4) AS tag_score
FROM (SELECT user_id, tag, recent_tf, recent_score FROM user_tag_scores WHERE recent_tf > 0)
QUALIFY tag_rank <= 3
