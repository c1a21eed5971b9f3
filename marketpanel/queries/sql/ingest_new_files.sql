WITH {{candles}},
{{payloads}},
{{mentions}},
{{landed_posts}},
runs AS (SELECT range AS run FROM range(1, 5)),
arrivals AS (
    SELECT time, CASE WHEN time < 1719741600 THEN 1 WHEN time >= 1719813600 THEN 2 ELSE 3 END AS came
    FROM (SELECT fetched_at AS time FROM candles UNION SELECT ingested_at FROM sightings)
),
bar_versions AS (
    SELECT asset, exchange, bar_interval, ts_open, close, came, [1, seq, candle_index] AS arrival
    FROM candles JOIN arrivals ON time = fetched_at
    UNION ALL
    SELECT asset, exchange, bar_interval, ts_open, close, 0, [0] FROM ohlcv_raw
),
held_bars AS (
    SELECT run, asset, ts_open, arg_max(close, arrival) AS close, bool_or(came = run) AS is_offered,
           min(came) = run AS is_new
    FROM bar_versions JOIN runs ON came <= run
    WHERE exchange = 'binance' AND bar_interval = '4h' GROUP BY run, asset, ts_open
),
offers AS (
    SELECT came, platform, post_id, asset, post_ts FROM sightings JOIN arrivals ON time = ingested_at
    QUALIFY row_number() OVER (
        PARTITION BY came, platform, post_id ORDER BY ingested_at, source_rank, seq) = 1
),
held_posts AS (
    SELECT * FROM (
        SELECT * FROM offers
        UNION ALL
        SELECT 0, platform, post_id, asset, post_ts FROM social_posts_raw
    )
    QUALIFY row_number() OVER (PARTITION BY platform, post_id ORDER BY came) = 1
)
SELECT run, 'bars' AS section, asset, 'all' AS platform, count(*) FILTER (is_offered) AS offered,
       count(*) FILTER (is_new) AS added, count(*) AS row_count,
       make_timestamp(min(ts_open) * 1000000)::DATE AS earliest,
       make_timestamp(max(ts_open) * 1000000)::DATE AS latest, arg_max(close, ts_open) AS last_close
FROM held_bars GROUP BY run, asset
UNION ALL
SELECT run, 'posts', asset, platform,
       (SELECT count(*) FROM offers o
        WHERE o.came = run AND o.asset = p.asset AND o.platform = p.platform),
       count(*) FILTER (came = run), count(*), make_timestamp(min(post_ts) * 1000000)::DATE,
       make_timestamp(max(post_ts) * 1000000)::DATE, NULL
FROM held_posts p JOIN runs ON came <= run WHERE asset IS NOT NULL GROUP BY run, asset, platform
