-- All pairs of titles with half of their topics in common, by brute force.
-- uses: title_topics
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY title_id) AS size FROM title_topics)
SELECT a.title_id AS title_a, b.title_id AS title_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.kind = b.kind AND a.name = b.name AND a.title_id < b.title_id
GROUP BY a.title_id, b.title_id, a.size, b.size
HAVING similarity >= 0.5
