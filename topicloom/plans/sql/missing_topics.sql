-- Catalog names that are no usable topic.
-- uses: catalog_flatten, usable_tag_topics, usable_person_topics, user_titles
WITH usable AS (
    SELECT 'tag' AS kind, tag_name AS name FROM usable_tag_topics UNION SELECT 'person', tag_name FROM usable_person_topics
), carried AS (
    SELECT title_id, 'tag' AS kind, tag AS name
    FROM catalog_flatten UNION SELECT title_id, 'person', person FROM catalog_flatten
), missing AS (
    SELECT kind, name, count(DISTINCT title_id) AS titles, count(DISTINCT user_id) AS viewers
    FROM carried ANTI JOIN usable USING (kind, name) LEFT JOIN user_titles USING (title_id)
    WHERE title_id IS NOT NULL AND name IS NOT NULL
    GROUP BY kind, name
), folded AS (
    SELECT kind, name, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ' || chr(160), 'abcdefghijklmnopqrstuvwxyz') AS form,
           is_usable
    FROM (SELECT kind, name, true AS is_usable FROM usable UNION ALL SELECT kind, name, false FROM missing)
)
SELECT kind, name, titles, viewers, suggestion
FROM missing JOIN folded USING (kind, name)
LEFT JOIN (SELECT kind, form, min(name) AS suggestion
    FROM folded WHERE is_usable GROUP BY kind, form) USING (kind, form)
