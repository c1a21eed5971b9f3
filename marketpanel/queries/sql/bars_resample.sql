SELECT asset, exchange, bar_interval AS source_interval, bucket AS ts_open,
       first(open ORDER BY b.ts_open) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY b.ts_open) AS close, sum(volume) AS volume,
       if(bool_and(volume_usd IS NOT NULL), sum(volume_usd), NULL) AS volume_usd,
       count(*) AS source_bars, count(*) = needed AS complete
FROM (SELECT *, floor(ts_open / 14400)::BIGINT * 14400 AS bucket FROM ohlcv_raw) b
JOIN (VALUES ('1m', 240), ('5m', 48), ('15m', 16), ('1h', 4)) sizes(bar_interval, needed)
    USING (bar_interval)
GROUP BY asset, exchange, bar_interval, bucket, needed
