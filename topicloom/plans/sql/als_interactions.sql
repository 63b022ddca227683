-- The active viewers' titles under dense indexes.
-- uses: user_titles, active_users
SELECT user_id, title_id,
       (dense_rank() OVER (ORDER BY user_id) - 1)::INTEGER AS user_index,
       (dense_rank() OVER (ORDER BY title_id) - 1)::INTEGER AS title_index,
       1 AS interaction
FROM user_titles SEMI JOIN active_users USING (user_id)
