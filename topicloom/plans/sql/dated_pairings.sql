-- Tag and person pairings of every snapshot. A null credit list counts as empty and is flagged.
-- uses: catalog_rows
WITH credited AS (
    SELECT *, list_concat(coalesce(actors, [])[1:5], coalesce(directors, [])[1:5]) AS credits FROM catalog_rows
), tagged AS (
    SELECT snapshot_day, title_id, title, actors IS NOT NULL AND directors IS NOT NULL AS has_credits,
           list_concat(list_distinct(credits), CASE WHEN list_count(credits) < len(credits)
               THEN [NULL] ELSE [] END) AS people,
           unnest(relevant_tags) AS tag
    FROM credited
)
SELECT snapshot_day, title_id, title, has_credits, tag, unnest(people) AS person FROM tagged
