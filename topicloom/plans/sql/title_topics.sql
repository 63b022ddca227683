-- Each usable title's distinct topics, with the number of pairings that carry them.
-- uses: publishable_catalog
SELECT title_id, 'tag' AS kind, tag AS name, count(*) AS pairings FROM publishable_catalog GROUP BY ALL
UNION ALL
SELECT title_id, 'person', person, count(*) FROM publishable_catalog GROUP BY ALL
