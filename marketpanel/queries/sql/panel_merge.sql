WITH bars AS (SELECT * FROM ohlcv_raw),
{{price_features}},
{{synced_panel}},
panel AS (SELECT * FROM synced_panel),
{{scored}},
{{sentiment}},
{{merged_panel}}
SELECT * FROM merged_panel
