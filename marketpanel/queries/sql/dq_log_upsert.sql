WITH {{candles}},
first_run AS (WITH bars AS (SELECT * FROM ohlcv_raw), {{findings}} SELECT * FROM findings),
second_run AS (WITH bars AS (SELECT * FROM upserted_bars), {{findings}} SELECT * FROM findings)
SELECT *, 1719828000::BIGINT AS logged_at FROM second_run
UNION ALL
SELECT *, 1719568800 FROM first_run ANTI JOIN second_run USING (asset, ts_open, check_name)
