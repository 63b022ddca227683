-- The rows of both catalogs on every snapshot day, each with its relevant tag entries.
SELECT source, snapshot_day, title_id, title, actors, directors,
       [entry.tag FOR entry IN gpt_meta.l2_tags
        IF entry.relevance IN ('Extremely Relevant', 'Highly Relevant', 'Relevant')] AS relevant_tags
FROM (SELECT 'movie' AS source, * FROM movie_catalog UNION ALL BY NAME SELECT 'tv' AS source, * FROM tv_catalog)
