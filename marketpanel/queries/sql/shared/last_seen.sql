submissions AS (
    SELECT DISTINCT ON (id) * FROM reddit_submissions WHERE id IS NOT NULL ORDER BY id, seq DESC
),
replies AS (
    SELECT DISTINCT ON (id) * FROM reddit_comments WHERE id IS NOT NULL ORDER BY id, seq DESC
),
hot AS (
    SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY hot_rank, id) AS place
    FROM submissions WHERE hot_rank IS NOT NULL
)
