WITH {{candles}},
bars AS (SELECT * FROM ohlcv_raw UNION ALL BY NAME SELECT * FROM following_bars),
panel AS (
    SELECT asset, ts_open FROM prior_panel
    UNION SELECT asset, ts_open FROM bars WHERE exchange = 'binance' AND bar_interval = '4h'
),
{{findings}},
{{payloads}},
{{mentions}},
{{landed_posts}},
posts AS (
    SELECT * FROM social_posts_raw
    UNION ALL BY NAME SELECT * FROM added WHERE source_table IN ('reddit_submissions', 'tweets_api')
),
{{asset_summary}}
SELECT * FROM asset_summary
