-- The day's pairings.
-- uses: dated_pairings
SELECT title_id, title, tag, person FROM dated_pairings WHERE has_credits AND snapshot_day = DATE '2025-06-30'
