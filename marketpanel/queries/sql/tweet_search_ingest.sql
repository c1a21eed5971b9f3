WITH {{payloads}},
{{mentions}},
{{landed_posts}},
{{archive_search}},
{{matches}},
credits AS (
    SELECT DISTINCT ON (id) id::VARCHAR AS post_id, asset AS credited FROM matches
    WHERE result_rank <= 2000 AND coalesce(like_count, 2) >= 2 ORDER BY id, priority
)
SELECT added.* EXCLUDE (source_table) REPLACE (credited AS asset)
FROM added JOIN credits USING (post_id) WHERE source_table = 'tweets_archive'
