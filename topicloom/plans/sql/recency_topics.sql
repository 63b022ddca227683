-- The day's recency topics.
-- uses: topic_dump_backfill
SELECT * EXCLUDE (day) FROM topic_dump_backfill WHERE day = DATE '2025-06-30' AND model = 'Recency TF-IDF'
