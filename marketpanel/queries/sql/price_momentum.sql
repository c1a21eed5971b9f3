WITH bars AS (SELECT * FROM ohlcv_raw),
{{price_features}}
SELECT asset, ts_open, price_momentum_1, price_momentum_6 FROM price_features
