WITH {{archive_search}},
{{matches}}
SELECT asset, id, result_rank, post_ts, like_count FROM matches
WHERE result_rank <= 1000 AND coalesce(like_count, 2) >= 2
