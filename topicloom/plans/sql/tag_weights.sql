-- The day's finite weights.
-- uses: dated_weights
SELECT tag, idf FROM dated_weights WHERE idf_day = DATE '2025-06-30'
