-- How widely and how evenly each model picks.
-- uses: title_topics, day_picks
WITH stock AS (
    SELECT DISTINCT unnest(['TF-IDF', 'Recency TF-IDF']) AS model, kind, name FROM title_topics
), exposures AS (
    SELECT model, kind, count(user_id) AS exposure, count(*) OVER (PARTITION BY model, kind) AS n,
           row_number() OVER (PARTITION BY model, kind ORDER BY count(user_id)) AS i
    FROM stock LEFT JOIN day_picks USING (model, kind, name) GROUP BY model, kind, name
)
SELECT model, kind, n AS names_available, count(*) FILTER (exposure > 0) AS names_picked,
       sum(exposure)::BIGINT AS picks,
       sum(exposure) FILTER (i > n - 10) / sum(exposure) AS top10_share,
       sum((2 * i - n - 1) * exposure) / (n * sum(exposure)) AS gini
FROM exposures
GROUP BY model, kind, n
HAVING sum(exposure) > 0
