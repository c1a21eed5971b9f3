WITH {{candles}},
bars AS (SELECT * FROM backfilled_bars),
{{findings}},
{{last_seen}},
{{payloads}},
{{mentions}},
{{landed_posts}},
{{archive_search}},
{{matches}},
top_day AS (
    SELECT id, row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, id)
        <= if(subreddit IN (SELECT unnest(subreddits) FROM asset_universe), 100, 200) AS is_head
    FROM submissions WHERE score IS NOT NULL AND created_utc >= 1719828000 - 86400
),
stored AS (
    SELECT asset, 'reddit' AS kind, upvotes, is_head
    FROM sightings JOIN submissions USING (seq) LEFT JOIN top_day USING (id)
    WHERE source_table = 'reddit_submissions'
    UNION ALL
    SELECT arg_min(asset, priority), 'twitter', max(like_count), arg_min(result_rank, priority) <= 2000
    FROM matches WHERE coalesce(like_count, 2) >= 2 AND length(body) >= 20 GROUP BY id
    UNION ALL SELECT asset, 'bar', NULL, NULL FROM bars
    UNION ALL SELECT asset, 'issue', NULL, NULL FROM findings
)
SELECT asset, count(*) FILTER (kind = 'bar') AS bars, count(*) FILTER (kind = 'bar') AS panel_rows,
       count(*) FILTER (kind = 'issue') AS dq_issues,
       count(*) FILTER (kind = 'reddit') AS reddit_posts,
       count(*) FILTER (kind = 'twitter') AS twitter_posts,
       count(*) FILTER (kind = 'reddit' AND is_head) AS reddit_heads,
       count(*) FILTER (kind = 'twitter' AND is_head) AS twitter_heads,
       coalesce(sum(upvotes), 0)::BIGINT AS upvotes,
       coalesce(sum(upvotes) FILTER (is_head), 0)::BIGINT AS head_upvotes
FROM stored WHERE asset IS NOT NULL GROUP BY asset
