-- Shared topic names and the rows that they add.
-- uses: tfidf_picks
WITH shared AS (
    SELECT topic_name, count(*) AS topic_rows, list_sort(list_distinct(list(topic_type))) AS types
    FROM topics WHERE topic_name IS NOT NULL GROUP BY topic_name HAVING count(*) > 1
)
SELECT topic_name, topic_rows, types, count(name) AS picks, count(name) * (topic_rows - 1) AS extra_rows
FROM shared LEFT JOIN tfidf_picks ON name = topic_name
GROUP BY topic_name, topic_rows, types
