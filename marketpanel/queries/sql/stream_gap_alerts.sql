WITH bars AS (SELECT * FROM ohlcv_raw),
{{findings}}
SELECT asset, ts_open, check_name, previous_ts, observed FROM gap_findings
