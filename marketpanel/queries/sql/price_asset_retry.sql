WITH {{candles}},
faults AS (
    SELECT asset, (SELECT count(reject_reason) FROM judged_candles c
                   WHERE c.asset = p.asset AND exchange = 'binance' AND bar_interval = '4h') AS bad
    FROM (SELECT DISTINCT asset FROM candle_pages WHERE exchange = 'binance' AND bar_interval = '4h') p
),
tries AS (
    SELECT 1::BIGINT AS run, asset, if(bad > 0, 'failed', 'loaded') AS status, bad FROM faults
    UNION ALL
    SELECT 2, asset, 'loaded', bad FROM faults WHERE bad > 0
),
stored AS (SELECT * FROM ohlcv_raw WHERE exchange = 'binance' AND bar_interval = '4h'),
held AS (
    SELECT 'failed' AS status, asset, ts_open, close, false AS is_loaded FROM stored
    UNION ALL
    SELECT 'loaded', asset, ts_open, close, false
    FROM stored ANTI JOIN backfilled_bars USING (asset, ts_open)
    UNION ALL
    SELECT 'loaded', asset, ts_open, close, true FROM backfilled_bars
)
SELECT run, asset, status, bad AS bad_candles, count(*) FILTER (is_loaded) AS bars_loaded,
       count(ts_open) AS bars, if(status = 'loaded', count(ts_open), 0) AS panel_rows,
       arg_max(close, ts_open) AS last_close
FROM tries LEFT JOIN held USING (status, asset) GROUP BY run, asset, status, bad
