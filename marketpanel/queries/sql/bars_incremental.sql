WITH {{candles}}
SELECT * FROM following_bars
