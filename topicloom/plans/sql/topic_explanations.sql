-- The three watched titles that contribute most to each pick.
-- uses: tfidf_picks, user_titles, title_topics, title_sets
SELECT user_id, kind, name,
       row_number() OVER (
           PARTITION BY user_id, kind, name ORDER BY pairings DESC, last_day DESC, title_id
       )::INTEGER AS title_rank,
       title_id, title, pairings AS contribution,
       pairings / sum(pairings) OVER (PARTITION BY user_id, kind, name) AS share
FROM user_titles
JOIN title_topics USING (title_id)
JOIN tfidf_picks USING (user_id, kind, name)
JOIN title_sets USING (title_id)
QUALIFY title_rank <= 3
