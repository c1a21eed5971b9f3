WITH {{candles}},
first_run AS (WITH bars AS (SELECT * FROM ohlcv_raw), {{findings}} SELECT * FROM findings),
second_run AS (WITH bars AS (SELECT * FROM upserted_bars), {{findings}} SELECT * FROM findings),
logged AS (
    SELECT asset, check_name AS found_by, second_run.severity IS NOT NULL AS stands
    FROM first_run FULL JOIN second_run USING (asset, ts_open, check_name)
)
SELECT check_name, count(asset) AS log_rows, count(*) FILTER (stands) AS standing,
       count(*) FILTER (NOT stands) AS mended, count(DISTINCT asset) AS assets
FROM unnest(['zero_volume', 'ohlc_invalid', 'duplicate_bar', 'price_gap', 'time_gap', 'all'])
    names(check_name)
LEFT JOIN logged ON check_name IN (found_by, 'all')
GROUP BY check_name
