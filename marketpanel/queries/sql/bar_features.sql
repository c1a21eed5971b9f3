SELECT asset, exchange, bar_interval, ts_open,
       CASE WHEN volume_usd > 0 THEN ln(volume_usd) END AS log_volume,
       CASE WHEN open <> 0 THEN (high - low) / open END AS bar_range
FROM ohlcv_raw
