-- The publishable tag topics, with the usable titles that have them as a tag.
-- uses: usable_tag_topics, title_topics
SELECT *, (SELECT count(*) FROM title_topics WHERE kind = 'tag' AND name = tag_name) AS titles
FROM usable_tag_topics
