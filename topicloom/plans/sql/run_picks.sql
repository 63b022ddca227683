-- Both TF-IDF models' picks on three days, and on the middle day with only the rows that met the cutoff.
-- Viewers without recent titles are included and flagged.
-- uses: watch_entries, dated_publishable, dated_weights
WITH runs(day, is_early) AS (
    VALUES (DATE '2025-06-29', false), (DATE '2025-06-30', false), (DATE '2025-07-01', false), (DATE '2025-06-30', true)
), watched AS (
    SELECT day, is_early, user_id, title_id, max(watch_day) > day - 15 AS is_recent
    FROM runs JOIN watch_entries ON watch_day BETWEEN day - 89 AND day
    WHERE NOT is_early OR landed_at < TIMESTAMP '2025-07-01 03:00:00'
    GROUP BY day, is_early, user_id, title_id
), matched AS (
    SELECT watched.*, tag, person, NOT bool_or(is_recent) OVER viewer AS is_idle
    FROM watched JOIN dated_publishable p ON p.title_id = watched.title_id AND snapshot_day = day AND has_credits
    WINDOW viewer AS (PARTITION BY day, is_early, user_id)
    QUALIFY min(watched.title_id) OVER viewer < max(watched.title_id) OVER viewer
), tags AS (
    SELECT day, is_early, user_id, is_idle, matched.tag AS name, bool_or(is_recent) AS is_recent,
           count(*) * coalesce(min(idf), 0) AS score,
           count(*) FILTER (is_recent) * coalesce(min(idf), 0) AS recent_score
    FROM matched LEFT JOIN dated_weights w ON w.tag = matched.tag AND idf_day = day
    GROUP BY day, is_early, user_id, is_idle, matched.tag
), people AS (
    SELECT day, is_early, user_id, is_idle, person AS name, count(*)::DOUBLE AS score
    FROM matched
    GROUP BY day, is_early, user_id, is_idle, person
    QUALIFY row_number() OVER (PARTITION BY day, is_early, user_id ORDER BY count(*) DESC, person) <= 2
), leading_tags AS (
    SELECT * FROM tags WHERE is_recent
    QUALIFY row_number() OVER (PARTITION BY day, is_early, user_id ORDER BY recent_score DESC, name) <= 3
), sections AS (
    SELECT day, is_early, user_id, is_idle, 'TF-IDF' AS model, 'tag' AS kind, 1 AS section, name, score FROM tags
    QUALIFY row_number() OVER (PARTITION BY day, is_early, user_id ORDER BY score DESC, name) <= 8
    UNION ALL
    SELECT day, is_early, user_id, is_idle, 'Recency TF-IDF', 'tag', 0, name, recent_score FROM leading_tags
    UNION ALL
    SELECT day, is_early, user_id, is_idle, 'Recency TF-IDF', 'tag', 1, name, score
    FROM tags ANTI JOIN leading_tags USING (day, is_early, user_id, name)
    QUALIFY row_number() OVER (PARTITION BY day, is_early, user_id ORDER BY score DESC, name) <= 5
    UNION ALL
    SELECT day, is_early, user_id, is_idle, unnest(['TF-IDF', 'Recency TF-IDF']), 'person', 2, name, score FROM people
)
SELECT day, is_early, model, user_id, kind, name, model = 'Recency TF-IDF' AND is_idle AS is_fallback,
       row_number() OVER (PARTITION BY day, is_early, model, user_id, kind ORDER BY section, score DESC,
           name)::INTEGER AS rank,
       CASE WHEN model = 'TF-IDF' AND kind = 'person' THEN 1.0 ELSE round(score, 4) END AS tag_score
FROM sections
