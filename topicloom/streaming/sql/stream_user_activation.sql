-- When each viewer's second usable title landed.
-- uses: watch_entries, title_sets
WITH firsts AS (
    SELECT user_id, title_id, min(landed_at) AS landed_at
    FROM watch_entries SEMI JOIN title_sets USING (title_id) GROUP BY user_id, title_id
)
SELECT user_id, min(landed_at) OVER (PARTITION BY user_id) AS first_seen_at, landed_at AS activated_at,
       title_id AS activating_title_id
FROM firsts
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY landed_at, title_id) = 2
