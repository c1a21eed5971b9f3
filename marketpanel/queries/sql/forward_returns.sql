WITH bars AS (SELECT * FROM ohlcv_raw),
{{price_features}}
SELECT * FROM forward
