WITH {{payloads}},
{{mentions}},
{{landed_posts}},
{{last_seen}}
SELECT * EXCLUDE (source_table) FROM added
WHERE source_table = 'reddit_submissions' AND post_id IN (SELECT id FROM hot WHERE place <= 100)
