-- Exact quantiles of each tag's scores.
-- uses: user_tag_scores
WITH ordered AS (SELECT tag, count(*) AS users, list(score ORDER BY score) AS scores FROM user_tag_scores GROUP BY tag)
SELECT tag, users, scores[(50 * users + 99) // 100] AS p50, scores[(90 * users + 99) // 100] AS p90,
       scores[(99 * users + 99) // 100] AS p99, scores[users] AS max_score
FROM ordered
