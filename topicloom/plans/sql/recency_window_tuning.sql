-- The recency model's tags against the following week, for three lengths of the recent window.
-- uses: user_content, min_title_users, tag_weights, new_titles, title_topics
WITH lengths AS (
    SELECT unnest([7, 15, 30]) AS recent_days
), scores AS (
    SELECT recent_days, user_id, tag, count(*) AS tf, coalesce(min(idf), 0) AS weight,
           count(*) FILTER (last_day > DATE '2025-06-30' - recent_days) AS recent_tf
    FROM (SELECT *, unnest([7, 15, 30]) AS recent_days FROM user_content) LEFT JOIN tag_weights USING (tag)
    GROUP BY recent_days, user_id, tag
), first_tags AS (
    SELECT recent_days, user_id, tag FROM scores WHERE recent_tf > 0
    QUALIFY row_number() OVER (PARTITION BY recent_days, user_id ORDER BY recent_tf * weight DESC, tag) <= 3
), further_tags AS (
    SELECT recent_days, user_id, tag
    FROM scores
    SEMI JOIN first_tags a USING (recent_days, user_id) ANTI JOIN first_tags b USING (recent_days, user_id, tag)
    QUALIFY row_number() OVER (PARTITION BY recent_days, user_id ORDER BY tf * weight DESC, tag) <= 5
), picked AS (
    SELECT recent_days, user_id, list(tag) AS names FROM (FROM first_tags UNION ALL FROM further_tags) GROUP BY ALL
), truth AS (
    SELECT user_id, list(DISTINCT name) AS true_tags, unnest([7, 15, 30]) AS recent_days
    FROM new_titles SEMI JOIN min_title_users USING (user_id) JOIN title_topics USING (title_id)
    WHERE kind = 'tag' GROUP BY user_id
), outcomes AS (
    SELECT *, len(list_intersect(coalesce(names, []), true_tags)) AS found
    FROM truth LEFT JOIN picked USING (recent_days, user_id)
)
SELECT recent_days, count(user_id) AS users, count(names) AS users_served, coalesce(sum(found), 0)::BIGINT AS hits,
       sum(found) / (8 * count(user_id)) AS precision_at_8, avg(found / len(true_tags)) AS mean_recall,
       avg((found > 0)::INTEGER) AS hit_rate
FROM lengths LEFT JOIN outcomes USING (recent_days)
GROUP BY recent_days
