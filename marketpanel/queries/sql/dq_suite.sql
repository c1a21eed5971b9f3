WITH bars AS (SELECT * FROM ohlcv_raw),
{{findings}}
SELECT *, 1719828000::BIGINT AS logged_at FROM findings
