-- One ordered list per viewer and model.
-- uses: day_picks
SELECT user_id, model, list({'tag_name': name, 'tag_score': tag_score} ORDER BY kind DESC, rank) AS picks
FROM day_picks
GROUP BY user_id, model
