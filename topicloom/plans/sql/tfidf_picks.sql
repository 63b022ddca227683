-- The plain TF-IDF model's picks of the day.
-- uses: day_picks
SELECT * EXCLUDE (model) FROM day_picks WHERE model = 'TF-IDF'
