-- Needs `bars`, `panel`, `posts` and `findings`.
asset_rows AS (
    SELECT asset, if(exchange = 'binance' AND bar_interval = '4h', 'bar', 'other') AS kind,
           ts_open, close FROM bars
    UNION ALL BY NAME SELECT asset, 'panel' AS kind FROM panel
    UNION ALL BY NAME SELECT asset, platform AS kind, upvotes FROM posts WHERE asset IS NOT NULL
    UNION ALL BY NAME SELECT asset, 'issue' AS kind FROM findings
),
asset_summary AS (
    SELECT asset, count(*) FILTER (kind = 'bar') AS bars,
           min(ts_open) FILTER (kind = 'bar') AS earliest_bar,
           max(ts_open) FILTER (kind = 'bar') AS latest_bar,
           arg_max(close, ts_open) FILTER (kind = 'bar') AS last_close,
           count(*) FILTER (kind = 'panel') AS panel_rows,
           count(*) FILTER (kind = 'reddit') AS reddit_posts,
           count(*) FILTER (kind = 'twitter') AS twitter_posts,
           coalesce(sum(upvotes), 0)::BIGINT AS upvotes,
           count(*) FILTER (kind = 'issue') AS dq_issues
    FROM asset_rows GROUP BY asset
)
