-- The day's publishable pairings.
-- uses: dated_publishable
SELECT title_id, title, tag, person FROM dated_publishable WHERE has_credits AND snapshot_day = DATE '2025-06-30'
