-- TF-IDF topics by distinct titles, with null credits as empty and topics matched by type.
-- uses: user_titles, dated_publishable, tag_weights, topic_columns
WITH matched AS (
    SELECT user_id, title_id, tag, person
    FROM user_titles JOIN dated_publishable USING (title_id)
    WHERE snapshot_day = DATE '2025-06-30'
    QUALIFY count(DISTINCT title_id) OVER (PARTITION BY user_id) >= 2
), picked AS (
    SELECT user_id, tag AS name, ['L2-tag'] AS types, count(DISTINCT title_id) * coalesce(min(idf), 0) AS score
    FROM matched LEFT JOIN tag_weights USING (tag)
    GROUP BY user_id, tag
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, tag) <= 8
    UNION ALL
    SELECT user_id, person, ['Actor', 'Director'], 1.0
    FROM matched
    GROUP BY user_id, person
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(DISTINCT title_id) DESC, person) <= 2
)
SELECT tag_id, user_id, tag_name, round(score, 4) AS tag_score, type, category, parent_id, 'TF-IDF' AS model,
       'v1' AS version
FROM picked JOIN topic_columns ON name = tag_name
WHERE list_contains(types, type)
