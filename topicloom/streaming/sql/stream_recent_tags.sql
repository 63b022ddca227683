-- The three best tags of the 15 days up to the latest watch day.
-- uses: watch_entries, publishable_catalog, tag_weights
WITH watched AS (
    SELECT DISTINCT user_id, title_id, (SELECT max(watch_day) FROM watch_history) AS window_end
    FROM watch_entries WHERE watch_day > (SELECT max(watch_day) FROM watch_history) - 15
), scored AS (
    SELECT user_id, tag, window_end, count(*) AS tf, count(*) * coalesce(min(idf), 0) AS score
    FROM watched JOIN publishable_catalog USING (title_id) LEFT JOIN tag_weights USING (tag)
    GROUP BY user_id, tag, window_end
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, tag)::INTEGER AS tag_rank,
       tag, tf, round(score, 4) AS tag_score, window_end
FROM scored
QUALIFY tag_rank <= 3
