WITH bars AS (SELECT * FROM ohlcv_raw),
{{price_features}},
{{synced_panel}}
SELECT * FROM synced_panel
