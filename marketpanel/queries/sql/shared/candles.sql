steps(bar_interval, step) AS (
    VALUES ('1m', 60), ('5m', 300), ('15m', 900), ('1h', 3600), ('4h', 14400), ('1d', 86400)
),
page_candles AS (
    SELECT seq, fetched_at, asset, exchange, bar_interval,
           generate_subscripts(candles, 1) - 1 AS candle_index, unnest(candles) AS c
    FROM (SELECT DISTINCT * FROM candle_pages)
),
judged_candles AS (
    SELECT *, CASE WHEN step IS NULL THEN 'unknown_interval'
                   WHEN c[1] + c[2] + c[3] + c[4] + c[5] + c[6] IS NULL THEN 'incomplete'
              END AS reject_reason
    FROM page_candles LEFT JOIN steps USING (bar_interval)
),
candles AS (
    SELECT seq, candle_index, fetched_at, asset, exchange, bar_interval,
           floor(c[1] / 1000)::BIGINT AS ts_open, ts_open + step - 1 AS ts_close,
           c[2] AS open, c[3] AS high, c[4] AS low, c[5] AS close, c[6] AS volume,
           c[5] * c[6] AS volume_usd
    FROM judged_candles WHERE reject_reason IS NULL
),
landed_bars AS (
    SELECT * EXCLUDE (seq, candle_index, fetched_at),
           NULL::BIGINT AS trade_count, 1719828000::BIGINT AS ingested_at
    FROM candles
    QUALIFY row_number() OVER (
        PARTITION BY asset, exchange, bar_interval, ts_open ORDER BY seq DESC, candle_index DESC) = 1
),
backfilled_bars AS (
    SELECT * FROM landed_bars
    WHERE exchange = 'binance' AND bar_interval = '4h' AND ts_open >= 1719828000 - 365 * 86400
),
following_bars AS (
    SELECT * FROM landed_bars b
    WHERE exchange = 'binance' AND bar_interval = '4h' AND ts_open >= coalesce(
        (SELECT max(ts_open) + 1 FROM ohlcv_raw s
         WHERE s.asset = b.asset AND s.exchange = 'binance' AND s.bar_interval = '4h'),
        1719828000 - 30 * 86400)
),
upserted_bars AS (
    SELECT * FROM landed_bars
    UNION ALL BY NAME
    SELECT * FROM ohlcv_raw ANTI JOIN landed_bars USING (asset, exchange, bar_interval, ts_open)
)
