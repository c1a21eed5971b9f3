-- Needs `panel` and `sentiment`.
merged_panel AS (
    SELECT * FROM panel ANTI JOIN signals USING (asset, ts_open)
    UNION ALL BY NAME
    SELECT s.*, true AS has_sentiment, if(s.post_count >= 5, 'high', 'low') AS sentiment_quality,
           if(p.asset IS NULL, false, has_price) AS has_price, 1719828000 AS updated_at,
           open, high, low, close, volume, volume_usd, ret_1bar, ret_3bar, ret_6bar, ret_12bar,
           log_volume, price_momentum_1, price_momentum_6, realized_vol_6, bar_range
    FROM signals s LEFT JOIN panel p USING (asset, ts_open)
)
