-- Weights by position beside weights by name.
-- uses: tag_weights, user_content
WITH listed AS (
    SELECT topic_name AS tag, row_number() OVER (ORDER BY topic_id) - 1 AS place
    FROM topics WHERE topic_type = 'L2-tag' AND published_count > 10
), positions AS (
    SELECT tag, max(place) AS list_position FROM listed WHERE tag IS NOT NULL GROUP BY tag
), audiences AS (
    SELECT tag, count(DISTINCT user_id) AS viewers FROM user_content GROUP BY tag
)
SELECT p.tag, list_position, s.tag AS slot_tag, CASE WHEN isfinite(s.idf) THEN s.idf ELSE 0 END AS idf_by_position,
       coalesce(w.idf, 0) AS idf_by_name, w.idf IS NOT NULL AS has_weight, coalesce(s.tag = p.tag, false) AS aligned,
       coalesce(a.viewers, 0) AS viewers
FROM positions p
LEFT JOIN idf_weights s ON s.slot = list_position AND s.idf_day = DATE '2025-06-30'
LEFT JOIN tag_weights w ON w.tag = p.tag
LEFT JOIN audiences a ON a.tag = p.tag
