-- Every viewer's tag profile.
-- uses: user_content, tag_weights
WITH counted AS (
    SELECT user_id, tag, count(*) AS tf, count(*) FILTER (is_recent) AS recent_tf FROM user_content GROUP BY ALL
), weighted AS (
    SELECT counted.*, coalesce(tag_weights.idf, 0) AS idf FROM counted LEFT JOIN tag_weights USING (tag)
)
SELECT *, tf * idf AS score, recent_tf * idf AS recent_score,
       row_number() OVER (PARTITION BY user_id ORDER BY tf * idf DESC, tag)::INTEGER AS tag_rank
FROM weighted
