-- Smoothed idf over the day's titles.
-- uses: catalog_rows
WITH tagged AS (
    SELECT title_id, unnest(list_distinct(relevant_tags)) AS tag
    FROM catalog_rows WHERE snapshot_day = DATE '2025-06-30' AND title_id IS NOT NULL
), counted AS (
    SELECT tag, count(DISTINCT title_id) AS titles, (SELECT count(DISTINCT title_id) FROM tagged) AS all_titles
    FROM tagged GROUP BY tag
)
SELECT *, round(ln((1 + all_titles) / (1 + titles)), 4) AS idf FROM counted
