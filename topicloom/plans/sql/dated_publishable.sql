-- The pairings of every snapshot whose tag and person are usable topics.
-- uses: dated_pairings, usable_tag_topics, usable_person_topics
SELECT * FROM dated_pairings
WHERE title_id IS NOT NULL
  AND tag IN (SELECT tag_name FROM usable_tag_topics)
  AND person IN (SELECT tag_name FROM usable_person_topics)
