-- The eight best tags with a half-life of 15 days.
-- uses: user_content, min_title_users, tag_weights
WITH scored AS (
    SELECT user_id, tag, sum(pow(0.5, (DATE '2025-06-30' - last_day) / 15)) * coalesce(min(idf), 0) AS score
    FROM user_content SEMI JOIN min_title_users USING (user_id) LEFT JOIN tag_weights USING (tag)
    GROUP BY user_id, tag
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, tag)::INTEGER AS tag_rank, tag,
       score
FROM scored
QUALIFY tag_rank <= 8
