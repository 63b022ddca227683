-- The titles without topics, and why.
-- uses: catalog_rows, publishable_catalog, title_viewers
WITH listed AS (
    SELECT * FROM catalog_rows WHERE snapshot_day = DATE '2025-06-30' AND title_id IS NOT NULL
), relevant AS (
    SELECT title_id, actors IS NOT NULL AND directors IS NOT NULL AS has_credits, unnest(relevant_tags) AS tag
    FROM listed
), with_topic AS (
    SELECT * FROM relevant WHERE tag IN (SELECT tag_name FROM usable_tag_topics)
), ids AS (
    SELECT title_id FROM listed UNION SELECT title_id FROM title_viewers
)
SELECT title_id,
       CASE WHEN title_id NOT IN (SELECT title_id FROM listed) THEN 'not_in_catalog'
            WHEN title_id NOT IN (SELECT title_id FROM relevant) THEN 'no_relevant_tag'
            WHEN title_id NOT IN (SELECT title_id FROM with_topic) THEN 'no_publishable_tag'
            WHEN title_id NOT IN (SELECT title_id FROM with_topic WHERE has_credits) THEN 'null_people'
            ELSE 'no_known_person' END AS reason,
       coalesce(v.viewers, 0) AS viewers
FROM ids ANTI JOIN publishable_catalog USING (title_id) LEFT JOIN title_viewers v USING (title_id)
