WITH {{candles}},
earlier AS (WITH bars AS (SELECT * FROM ohlcv_raw), {{price_features}} SELECT * FROM lagged_bars),
bars AS (SELECT * FROM upserted_bars),
{{price_features}}
SELECT f.*, CASE
    WHEN o.asset IS NULL THEN 'added'
    WHEN [o.open, o.high, o.low, o.close, o.volume] <> [f.open, f.high, f.low, f.close, f.volume]
        OR o.volume_usd IS DISTINCT FROM f.volume_usd THEN 'revised'
    WHEN o.close_1 IS DISTINCT FROM n.close_1 OR o.close_6 IS DISTINCT FROM n.close_6 THEN 'knock_on'
END AS change_kind
FROM price_features f
JOIN lagged_bars n USING (asset, ts_open)
LEFT JOIN earlier o USING (asset, ts_open)
WHERE change_kind IS NOT NULL
