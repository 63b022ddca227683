-- Five popular unwatched titles per pick, chosen from all candidates.
-- uses: tfidf_picks, title_topics, title_viewers, user_titles
SELECT user_id, kind, name,
       row_number() OVER (PARTITION BY user_id, kind, name ORDER BY coalesce(v.viewers, 0) DESC,
           title_id)::INTEGER AS title_rank,
       title_id, coalesce(v.viewers, 0) AS viewers
FROM tfidf_picks JOIN title_topics USING (kind, name) LEFT JOIN title_viewers v USING (title_id)
     ANTI JOIN user_titles USING (user_id, title_id)
QUALIFY title_rank <= 5
