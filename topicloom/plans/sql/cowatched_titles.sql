-- Each title's ten partners of greatest overlap.
-- uses: audience_overlaps
SELECT title_id,
       row_number() OVER (PARTITION BY title_id ORDER BY overlap DESC, shared_viewers DESC,
           neighbor_id)::INTEGER AS neighbor_rank,
       neighbor_id, shared_viewers, overlap
FROM audience_overlaps
QUALIFY neighbor_rank <= 10
