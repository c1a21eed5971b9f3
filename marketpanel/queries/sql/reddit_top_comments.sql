WITH {{last_seen}}
SELECT hot.subreddit, submission_id, place AS post_rank, c.id AS comment_id,
       row_number() OVER (PARTITION BY submission_id ORDER BY sibling_rank NULLS LAST, c.id)
           AS comment_rank,
       body, c.score
FROM hot JOIN replies c ON submission_id = hot.id
WHERE place <= 50 AND reply_depth = 0
QUALIFY comment_rank <= 20
