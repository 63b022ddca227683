-- The picks whose rank changed overnight.
-- uses: run_picks
WITH ranks AS (
    SELECT user_id, kind, name, max(rank) FILTER (day = DATE '2025-06-29') AS old_rank,
           max(rank) FILTER (day = DATE '2025-06-30') AS new_rank
    FROM run_picks WHERE model = 'TF-IDF' AND NOT is_early GROUP BY user_id, kind, name
)
SELECT user_id, kind, name, CASE WHEN old_rank IS NULL THEN 'insert' WHEN new_rank IS NULL
       THEN 'delete' ELSE 'move' END AS change,
       old_rank, new_rank
FROM ranks
WHERE old_rank IS DISTINCT FROM new_rank
