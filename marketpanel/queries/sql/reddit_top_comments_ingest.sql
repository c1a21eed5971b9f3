WITH {{payloads}},
{{mentions}},
{{landed_posts}},
{{last_seen}}
SELECT * EXCLUDE (source_table) FROM added
WHERE source_table = 'reddit_comments' AND post_id IN (
    SELECT 'c_' || c.id FROM hot JOIN replies c ON submission_id = hot.id
    WHERE place <= 50 AND reply_depth = 0
    QUALIFY row_number() OVER (PARTITION BY hot.id ORDER BY sibling_rank NULLS LAST, c.id) <= 20
)
