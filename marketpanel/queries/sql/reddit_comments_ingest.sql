WITH {{payloads}},
{{mentions}},
{{landed_posts}}
SELECT * EXCLUDE (source_table) FROM added WHERE source_table = 'reddit_comments'
