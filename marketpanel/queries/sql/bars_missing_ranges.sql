WITH {{candles}},
filled AS (SELECT * FROM ohlcv_raw JOIN steps USING (bar_interval) WHERE ts_open % step = 0),
expected AS (
    SELECT asset, exchange, bar_interval, step,
           unnest(generate_series(min(ts_open), 1719828000, step)) AS ts_open
    FROM filled GROUP BY asset, exchange, bar_interval, step
),
empty_slots AS (
    SELECT *, ts_open - step * row_number() OVER (
        PARTITION BY asset, exchange, bar_interval ORDER BY ts_open) AS run
    FROM expected ANTI JOIN filled USING (asset, exchange, bar_interval, ts_open)
)
SELECT asset, exchange, bar_interval, min(ts_open) AS gap_start, max(ts_open) AS gap_end,
       count(*) AS missing_bars, (count(*) + 999) // 1000 AS requests,
       gap_end + step > 1719828000 AS reaches_now
FROM empty_slots GROUP BY asset, exchange, bar_interval, step, run
