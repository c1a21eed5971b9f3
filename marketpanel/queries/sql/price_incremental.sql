WITH {{candles}}
SELECT * FROM ohlcv_raw UNION ALL BY NAME SELECT * FROM following_bars
