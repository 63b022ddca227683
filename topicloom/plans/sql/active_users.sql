-- Viewers with three distinct entries, of which null may be one.
-- uses: watch_entries
SELECT user_id, count(DISTINCT title_id) AS interactions
FROM watch_entries
WHERE watch_day BETWEEN DATE '2025-04-02' AND DATE '2025-06-30'
GROUP BY user_id
HAVING count(DISTINCT title_id) + max((title_id IS NULL)::INTEGER) >= 3
