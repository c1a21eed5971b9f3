WITH {{candles}}
SELECT DISTINCT ON (asset, exchange, bar_interval)
       asset, exchange, bar_interval, ts_open, open, high, low, close, volume, seq,
       fetched_at > ts_close AS finished
FROM candles ORDER BY asset, exchange, bar_interval, ts_open DESC, seq DESC, candle_index DESC
