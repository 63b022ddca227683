-- The titles whose usable topics changed overnight.
-- uses: dated_publishable, title_sets, title_viewers
WITH earlier AS (
    SELECT title_id, list_sort(list(DISTINCT tag)) AS tags, list_sort(list(DISTINCT person)) AS people
    FROM dated_publishable WHERE has_credits AND snapshot_day = DATE '2025-06-29' GROUP BY title_id
), compared AS (
    SELECT title_id, CASE WHEN e.tags IS NULL THEN 'added' WHEN l.tags IS NULL
           THEN 'removed' ELSE 'changed' END AS change,
           coalesce(e.tags, []) AS old_tags, coalesce(l.tags, []) AS new_tags,
           coalesce(e.people, []) AS old_people, coalesce(l.people, []) AS new_people
    FROM earlier e FULL JOIN title_sets l USING (title_id)
)
SELECT title_id, change,
       [x FOR x IN new_tags IF NOT list_contains(old_tags, x)] AS tags_added,
       [x FOR x IN old_tags IF NOT list_contains(new_tags, x)] AS tags_removed,
       [x FOR x IN new_people IF NOT list_contains(old_people, x)] AS people_added,
       [x FOR x IN old_people IF NOT list_contains(new_people, x)] AS people_removed,
       coalesce(viewers, 0) AS viewers
FROM compared LEFT JOIN title_viewers USING (title_id)
WHERE old_tags <> new_tags OR old_people <> new_people
