-- The size of each stage.
-- uses: watch_window_scan, catalog_flatten, user_tag_scores, min_title_users
SELECT (SELECT count(*) FROM watch_window_scan) AS watch_rows,
       (SELECT count(*) FROM user_titles) AS user_title_pairs,
       (SELECT count(*) FROM catalog_flatten) AS flat_rows,
       (SELECT count(*) FROM publishable_catalog) AS publishable_rows,
       (SELECT count(*) FROM usable_tag_topics) AS tag_topics,
       (SELECT count(*) FROM usable_person_topics) AS people_topics,
       (SELECT count(*) FROM user_content) AS matched_rows,
       (SELECT count(*) FROM user_tag_scores) AS user_tag_pairs,
       (SELECT count(*) FROM min_title_users) AS eligible_users,
       (SELECT count(*) FROM min_title_users WHERE NOT has_recent) AS users_without_recent
