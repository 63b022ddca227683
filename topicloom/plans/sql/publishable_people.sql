-- The actor and director topics, with the usable titles that credit them.
-- uses: usable_person_topics, title_topics
SELECT *, (SELECT count(*) FROM title_topics WHERE kind = 'person' AND name = tag_name) AS titles
FROM usable_person_topics
