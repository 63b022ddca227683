-- Recent against earlier tag scores.
-- uses: user_content, tag_weights
WITH scored AS (
    SELECT user_id, tag, bool_or(is_recent) AS in_recent, bool_or(first_day < DATE '2025-06-16') AS in_earlier,
           count(*) FILTER (is_recent) * coalesce(min(idf), 0) AS recent,
           count(*) FILTER (first_day < DATE '2025-06-16') * coalesce(min(idf), 0) AS earlier
    FROM user_content LEFT JOIN tag_weights USING (tag)
    GROUP BY user_id, tag
)
SELECT user_id, sum(recent * earlier) / nullif(sqrt(sum(recent * recent) * sum(earlier * earlier)), 0) AS similarity,
       first(tag ORDER BY recent DESC, tag) FILTER (in_recent) AS recent_top_tag,
       first(tag ORDER BY earlier DESC, tag) FILTER (in_earlier) AS earlier_top_tag,
       count(*) FILTER (in_recent AND NOT in_earlier) AS new_tags
FROM scored
GROUP BY user_id
HAVING bool_or(in_recent) AND bool_or(in_earlier)
