-- Per picked topic, how often viewers with and without the pick started a title that carries it.
-- uses: new_titles, title_topics, tfidf_picks
WITH truth AS (
    SELECT DISTINCT user_id, kind, name
    FROM new_titles SEMI JOIN tfidf_picks USING (user_id) JOIN title_topics USING (title_id)
), picked AS (
    SELECT p.kind, p.name, count(*) AS picks, count(t.user_id) AS hits
    FROM tfidf_picks p LEFT JOIN truth t ON (t.user_id, t.kind, t.name) = (p.user_id, p.kind, p.name)
    WHERE p.user_id IN (SELECT user_id FROM truth)
    GROUP BY p.kind, p.name
), others AS (
    SELECT kind, name, count(*) AS starts FROM truth ANTI JOIN tfidf_picks USING (user_id, kind, name) GROUP BY ALL
), rates AS (
    SELECT picked.*, hits / picks AS hit_rate,
           coalesce(starts, 0) / nullif((SELECT count(DISTINCT user_id) FROM truth) - picks, 0) AS base_rate
    FROM picked LEFT JOIN others USING (kind, name)
)
SELECT *, hit_rate / nullif(base_rate, 0) AS lift FROM rates
