WITH {{last_seen}},
{{payloads}},
owners AS (
    SELECT DISTINCT ON (subreddit) asset, subreddit
    FROM (SELECT asset, priority, unnest(subreddits) AS subreddit FROM asset_universe)
    ORDER BY subreddit, priority
),
feeds AS (
    SELECT subreddit, id, reject_reason FROM hot JOIN texts USING (seq)
    WHERE source_table = 'reddit_submissions' AND place <= 100
)
SELECT asset, count(DISTINCT owners.subreddit) AS communities, count(id) AS fetched,
       count(id) FILTER (reject_reason IS NULL) AS offered
FROM asset_universe LEFT JOIN owners USING (asset) LEFT JOIN feeds USING (subreddit)
GROUP BY asset
