-- Distinct viewers of each title in the window.
-- uses: user_titles
SELECT title_id, count(*) AS viewers FROM user_titles GROUP BY title_id
