WITH bars AS (SELECT * FROM ohlcv_raw),
{{findings}},
{{payloads}},
{{mentions}},
{{landed_posts}},
posts AS (
    SELECT * FROM social_posts_raw
    UNION ALL BY NAME
    SELECT * EXCLUDE (source_table) FROM added WHERE source_table = 'tweets_api'
),
faulty_days AS (
    SELECT asset, floor(ts_open / 86400)::BIGINT * 86400 AS day_start
    FROM findings WHERE check_name IN ('ohlc_invalid', 'price_gap')
),
requests AS (
    SELECT unnest(['bars', 'panel', 'asset_posts']) AS kind, asset AS subject, day_start
    FROM faulty_days
    UNION
    SELECT 'platform_posts', unnest(['reddit', 'twitter']), day_start FROM faulty_days
    UNION
    SELECT 'post', id::VARCHAR, 0 FROM tweets_api WHERE id IS NOT NULL
),
held AS (
    SELECT *, if(kind = 'post', 0, floor(time / 86400)::BIGINT * 86400) AS day_start FROM (
        SELECT 'bars' AS kind, asset AS subject, ts_open AS time, volume AS amount FROM bars
        UNION ALL SELECT 'panel', asset, ts_open, volume FROM prior_panel
        UNION ALL SELECT 'asset_posts', asset, post_ts, upvotes FROM posts
        UNION ALL SELECT 'platform_posts', platform, post_ts, upvotes FROM posts
        UNION ALL SELECT 'post', post_id, post_ts, upvotes FROM posts WHERE platform = 'twitter'
    )
)
SELECT kind, subject, day_start, count(time) AS found, min(time) AS first_ts, max(time) AS last_ts,
       coalesce(sum(amount), 0) AS total
FROM requests LEFT JOIN held USING (kind, subject, day_start) GROUP BY ALL
