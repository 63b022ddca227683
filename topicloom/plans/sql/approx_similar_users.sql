-- All pairs of accounts with half of their titles in common, by brute force.
-- uses: user_titles
WITH sized AS (SELECT user_id, title_id, count(*) OVER (PARTITION BY user_id) AS size
    FROM user_titles QUALIFY size >= 5)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.title_id = b.title_id AND a.user_id < b.user_id
WHERE a.size <= 2 * b.size AND b.size <= 2 * a.size
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING similarity >= 0.5
