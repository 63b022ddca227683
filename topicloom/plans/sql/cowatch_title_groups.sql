-- Titles joined by chains of strong overlaps.
-- uses: audience_overlaps, title_viewers
WITH RECURSIVE reached(title_id, other_id) AS (
    SELECT title_id, title_id FROM title_viewers
    UNION
    SELECT reached.title_id, neighbor_id
    FROM reached JOIN audience_overlaps link ON link.title_id = other_id AND overlap >= 0.2
)
SELECT title_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY title_id
