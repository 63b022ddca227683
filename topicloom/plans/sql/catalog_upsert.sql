-- Every title's history over all snapshots, computed in one go.
-- uses: catalog_rows
WITH states AS (
    SELECT source, title_id, snapshot_day, min(title) AS title,
           list_sort(list_distinct(flatten(list(coalesce(relevant_tags, []))))) AS tags
    FROM catalog_rows WHERE title_id IS NOT NULL GROUP BY source, title_id, snapshot_day
), steps AS (
    SELECT *, row_number() OVER days > 1
              AND (title IS DISTINCT FROM lag(title) OVER days OR tags <> lag(tags) OVER days) AS is_revised
    FROM states WINDOW days AS (PARTITION BY source, title_id ORDER BY snapshot_day)
), latest AS (
    SELECT source, max(snapshot_day) AS latest_day FROM catalog_rows GROUP BY source
)
SELECT source, title_id, last(title ORDER BY snapshot_day) AS title, last(tags ORDER BY snapshot_day) AS tags,
       min(snapshot_day) AS first_seen, max(snapshot_day) AS last_seen, max(snapshot_day) = latest_day AS is_current,
       count(*) FILTER (is_revised) AS revisions
FROM steps JOIN latest USING (source)
GROUP BY source, title_id, latest_day
