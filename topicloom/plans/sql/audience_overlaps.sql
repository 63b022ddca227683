-- Every two titles with three shared viewers, in both directions, by brute force.
-- uses: user_titles, title_viewers
WITH sized AS (SELECT user_id, title_id, viewers FROM user_titles JOIN title_viewers USING (title_id))
SELECT a.title_id, b.title_id AS neighbor_id, count(*) AS shared_viewers,
       count(*) / (a.viewers + b.viewers - count(*)) AS overlap
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.title_id <> b.title_id
GROUP BY a.title_id, b.title_id, a.viewers, b.viewers
HAVING count(*) >= 3
