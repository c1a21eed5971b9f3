WITH {{candles}}
SELECT * FROM backfilled_bars
