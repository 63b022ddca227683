-- One row per usable title.
-- uses: publishable_catalog
SELECT title_id, min(title) AS title, list_sort(list(DISTINCT tag)) AS tags, list_sort(list(DISTINCT person)) AS people
FROM publishable_catalog
GROUP BY title_id
