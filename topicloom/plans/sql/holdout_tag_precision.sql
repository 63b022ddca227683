-- Both TF-IDF models and the popular tags against the following week.
-- uses: new_titles, title_topics, day_picks, tfidf_picks, popular_topics
WITH truth AS (
    SELECT user_id, list(DISTINCT name) AS true_tags
    FROM new_titles SEMI JOIN tfidf_picks USING (user_id) JOIN title_topics USING (title_id)
    WHERE kind = 'tag' GROUP BY user_id
), picked AS (
    SELECT model, user_id, list(name) AS names FROM day_picks WHERE kind = 'tag' GROUP BY model, user_id
    UNION ALL
    SELECT 'Popular', user_id, (SELECT list(name) FROM popular_topics WHERE kind = 'tag') FROM truth
), models AS (
    SELECT unnest(['TF-IDF', 'Recency TF-IDF', 'Popular']) AS model
), outcomes AS (
    SELECT model, user_id, names, len(true_tags) AS wanted, len(list_intersect(coalesce(names, []), true_tags)) AS found
    FROM (SELECT *, unnest((SELECT list(model) FROM models)) AS model FROM truth)
    LEFT JOIN picked USING (model, user_id)
)
SELECT model, count(user_id) AS users, count(names) AS users_served, coalesce(sum(found), 0)::BIGINT AS hits,
       sum(found) / (8 * count(user_id)) AS precision_at_8, avg(found / wanted) AS mean_recall,
       avg((found > 0)::INTEGER) AS hit_rate
FROM models LEFT JOIN outcomes USING (model)
GROUP BY model
