WITH bars AS (SELECT * FROM ohlcv_raw),
{{findings}}
SELECT * FROM gap_findings WHERE check_name = 'price_gap'
