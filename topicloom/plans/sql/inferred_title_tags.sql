-- Tags spread along audience neighbours. Each step carries all tags so far, until one adds none.
-- uses: cowatched_titles, title_topics
WITH RECURSIVE known(step, title_id, tag, votes, round_no) AS (
    SELECT 0, title_id, name, 0, 0 FROM title_topics WHERE kind = 'tag'
    UNION ALL
    (
        WITH taken AS (
            SELECT step + 1 AS step, c.title_id, tag, count(*)::INTEGER AS tally
            FROM cowatched_titles c JOIN known ON known.title_id = c.neighbor_id
            WHERE c.title_id NOT IN (SELECT title_id FROM known)
            GROUP BY known.step, c.title_id, tag
            HAVING count(*) >= 3
            QUALIFY row_number() OVER (PARTITION BY c.title_id ORDER BY count(*) DESC, tag) <= 3
        )
        SELECT step, title_id, tag, tally, step FROM taken
        UNION ALL
        SELECT step + 1, title_id, tag, votes, round_no FROM known WHERE EXISTS (SELECT 1 FROM taken)
    )
)
SELECT title_id, tag, votes, round_no FROM known WHERE round_no > 0 AND step = round_no
