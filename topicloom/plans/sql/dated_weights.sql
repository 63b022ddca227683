-- Each day's weight of a tag: that of its highest slot, if finite.
SELECT idf_day, tag, idf
FROM (SELECT * FROM idf_weights QUALIFY row_number() OVER (PARTITION BY idf_day, tag ORDER BY slot DESC) = 1)
WHERE isfinite(idf)
