WITH bars AS (SELECT * FROM ohlcv_raw),
{{price_features}},
merged AS (
    SELECT asset, ts_open, coalesce(p.ret_1bar, f.ret_1bar) AS ret_1bar,
           coalesce(p.ret_3bar, f.ret_3bar) AS ret_3bar, coalesce(p.ret_6bar, f.ret_6bar) AS ret_6bar,
           coalesce(p.ret_12bar, f.ret_12bar) AS ret_12bar,
           list_count([p.ret_1bar, p.ret_3bar, p.ret_6bar, p.ret_12bar]) AS known
    FROM prior_panel p JOIN forward f USING (asset, ts_open)
)
SELECT * EXCLUDE (known), list_count([ret_1bar, ret_3bar, ret_6bar, ret_12bar]) - known AS filled,
       1719828000::BIGINT AS updated_at
FROM merged WHERE filled > 0
