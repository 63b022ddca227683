-- The common shelf in each viewer's order.
-- uses: user_titles, title_sets, day_picks
WITH shelf AS (
    SELECT title_id, tags, row_number() OVER (ORDER BY count(*) DESC, title_id)::INTEGER AS shelf_rank
    FROM user_titles JOIN title_sets USING (title_id) WHERE is_recent GROUP BY title_id, tags
    QUALIFY shelf_rank <= 50
), offers AS (
    SELECT user_id, name, tag_score, unnest((SELECT list(shelf) FROM shelf)) AS offer
    FROM day_picks WHERE model = 'Recency TF-IDF' AND kind = 'tag'
), scored AS (
    SELECT user_id, offer.title_id AS title_id, offer.shelf_rank AS shelf_rank,
           round(sum(CASE WHEN list_contains(offer.tags, name) THEN tag_score ELSE 0 END), 4) AS affinity
    FROM offers GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY affinity DESC, shelf_rank)::INTEGER AS user_rank,
       title_id, shelf_rank, affinity
FROM scored
QUALIFY user_rank <= 10
