WITH bars AS (SELECT * FROM ohlcv_raw),
{{price_features}},
{{scored}},
{{sentiment}},
{{built_panel}}
SELECT * FROM built_panel
