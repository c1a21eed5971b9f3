bar_coverage AS (
    SELECT asset, count(*) AS bars, make_timestamp(min(ts_open) * 1000000)::DATE AS earliest,
           make_timestamp(max(ts_open) * 1000000)::DATE AS latest
    FROM ohlcv_raw WHERE exchange = 'binance' AND bar_interval = '4h' GROUP BY ALL
),
post_coverage AS (
    SELECT asset, platform, count(*) AS posts,
           make_timestamp(min(post_ts) * 1000000)::DATE AS earliest,
           make_timestamp(max(post_ts) * 1000000)::DATE AS latest
    FROM social_posts_raw WHERE asset IS NOT NULL GROUP BY ALL
)
