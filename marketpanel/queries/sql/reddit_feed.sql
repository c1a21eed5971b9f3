WITH {{last_seen}},
ranked AS (
    SELECT subreddit, 'hot' AS feed, place AS feed_rank, id, created_utc, score FROM hot
    UNION ALL
    SELECT subreddit, 'new', row_number() OVER (PARTITION BY subreddit ORDER BY created_utc DESC, id),
           id, created_utc, score
    FROM submissions WHERE created_utc IS NOT NULL
    UNION ALL
    SELECT subreddit, feed, row_number() OVER (PARTITION BY subreddit, feed ORDER BY score DESC, id),
           id, created_utc, score
    FROM submissions
    JOIN (VALUES ('top_hour', 1), ('top_day', 24), ('top_week', 168), ('top_month', 720))
        spans(feed, span) ON created_utc >= 1719828000 - span * 3600
    WHERE score IS NOT NULL
)
SELECT * FROM ranked WHERE feed_rank <= 100
