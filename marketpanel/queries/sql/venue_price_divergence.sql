WITH spreads AS (
    SELECT asset, o.exchange, bar_interval, ts_open, o.close / b.close - 1 AS spread
    FROM ohlcv_raw o JOIN ohlcv_raw b USING (asset, bar_interval, ts_open)
    WHERE o.exchange <> 'binance' AND b.exchange = 'binance' AND o.close > 0 AND b.close > 0
)
SELECT asset, exchange, bar_interval, count(*) AS bars, avg(spread) AS mean_spread,
       median(abs(spread)) AS median_abs_spread, max(abs(spread)) AS max_abs_spread,
       first(ts_open ORDER BY abs(spread) DESC, ts_open) AS worst_ts
FROM spreads GROUP BY ALL
