-- Each served viewer's 100 unwatched titles of greatest cosine between tag vectors.
-- uses: user_tag_scores, min_title_users, title_sets, tag_weights, user_titles
WITH viewers AS (
    SELECT user_id, tag, score, sqrt(sum(score * score) OVER (PARTITION BY user_id)) AS user_length
    FROM user_tag_scores SEMI JOIN min_title_users USING (user_id)
    WHERE score <> 0
), titles AS (
    SELECT title_id, tag, idf, sqrt(sum(idf * idf) OVER (PARTITION BY title_id)) AS title_length
    FROM (SELECT title_id, unnest(tags) AS tag FROM title_sets) JOIN tag_weights USING (tag)
), scored AS (
    SELECT user_id, title_id, round(sum(score * idf / (user_length * title_length)), 6) AS similarity
    FROM viewers JOIN titles USING (tag)
    GROUP BY user_id, title_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, title_id)::INTEGER AS title_rank,
       title_id, similarity
FROM scored ANTI JOIN user_titles USING (user_id, title_id)
WHERE similarity > 0
QUALIFY title_rank <= 100
