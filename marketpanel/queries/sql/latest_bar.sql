SELECT DISTINCT ON (asset) * FROM ohlcv_raw ORDER BY asset, ts_open DESC, exchange, bar_interval
