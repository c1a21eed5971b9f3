WITH bars AS (SELECT * FROM ohlcv_raw),
{{findings}}
SELECT * FROM findings WHERE check_name = 'duplicate_bar'
