WITH {{payloads}},
{{mentions}},
{{landed_posts}}
SELECT * EXCLUDE (source_table) FROM first_arrivals WHERE source_table = 'reddit_comments'
