-- Needs `price_features` and `sentiment`.
built_panel AS (
    SELECT asset, ts_open, open, high, low, p.close, volume, volume_usd,
           ret_1bar, ret_3bar, ret_6bar, ret_12bar,
           log_volume, p.price_momentum_1, price_momentum_6, realized_vol_6, bar_range,
           signals.* EXCLUDE (asset, ts_open),
           p.close IS NOT NULL AS has_price, post_count IS NOT NULL AS has_sentiment,
           CASE WHEN post_count >= 5 THEN 'high' WHEN post_count >= 1 THEN 'low' ELSE 'missing'
           END AS sentiment_quality,
           1719828000::BIGINT AS updated_at
    FROM price_features p
    JOIN forward USING (asset, ts_open)
    JOIN volatility USING (asset, ts_open)
    FULL JOIN signals USING (asset, ts_open)
)
