WITH bars AS (SELECT * FROM ohlcv_raw),
{{findings}}
SELECT count(*) AS issues FROM findings
