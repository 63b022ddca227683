-- Each viewer's 20 unwatched titles of greatest summed overlap with the watched ones.
-- uses: user_titles, cowatched_titles
WITH scored AS (
    SELECT user_id, neighbor_id, sum(overlap) AS score
    FROM user_titles JOIN cowatched_titles USING (title_id) GROUP BY user_id, neighbor_id
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, neighbor_id)::INTEGER AS title_rank,
       neighbor_id AS title_id, score
FROM scored s
WHERE NOT EXISTS (FROM user_titles w WHERE w.user_id = s.user_id AND w.title_id = s.neighbor_id)
QUALIFY title_rank <= 20
