WITH {{candles}}
SELECT b.*, CASE WHEN landed.close IS NULL THEN 'kept' WHEN stored.close IS NULL THEN 'inserted'
                 ELSE 'replaced' END AS outcome
FROM upserted_bars b
LEFT JOIN landed_bars landed USING (asset, exchange, bar_interval, ts_open)
LEFT JOIN ohlcv_raw stored USING (asset, exchange, bar_interval, ts_open)
