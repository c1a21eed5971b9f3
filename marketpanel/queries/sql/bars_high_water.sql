SELECT DISTINCT ON (asset, exchange, bar_interval)
       asset, exchange, bar_interval, ts_open AS last_ts, (ts_open + 1) * 1000 AS since_ms,
       ingested_at <= ts_close AS last_unfinished
FROM ohlcv_raw ORDER BY asset, exchange, bar_interval, ts_open DESC
