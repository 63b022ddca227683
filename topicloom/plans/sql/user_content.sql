-- Every watched title with each of its publishable pairings.
-- uses: user_titles, publishable_catalog
SELECT user_id, title_id, title, tag, person, first_day, last_day, is_recent
FROM user_titles JOIN publishable_catalog USING (title_id)
