WITH {{candles}}
SELECT seq, candle_index, j.asset, j.exchange, j.bar_interval, ts_open, ts_close,
       open, high, low, close, volume, volume_usd, reject_reason
FROM judged_candles j LEFT JOIN candles USING (seq, candle_index)
