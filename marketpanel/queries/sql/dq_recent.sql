WITH recent AS (SELECT * FROM ohlcv_raw WHERE greatest(ts_open, ingested_at) >= 1719360000),
first_run AS (
    WITH bars AS (SELECT * FROM ohlcv_raw EXCEPT SELECT * FROM recent), {{findings}}
    SELECT * FROM findings
),
second_run AS (
    WITH bars AS (SELECT * FROM ohlcv_raw), {{findings}}
    SELECT * FROM findings SEMI JOIN recent USING (asset, ts_open) WHERE check_name NOT LIKE '%gap'
    UNION ALL
    SELECT * EXCLUDE (previous_ts) FROM gap_findings g WHERE EXISTS (
        SELECT 1 FROM recent r WHERE r.asset = g.asset AND r.ts_open IN (g.ts_open, g.previous_ts)
            AND r.exchange = 'binance' AND r.bar_interval = '4h')
)
SELECT *, 1719828000::BIGINT AS logged_at FROM second_run
UNION ALL
SELECT *, 1719360000 FROM first_run ANTI JOIN second_run USING (asset, ts_open, check_name)
