-- Needs `price_features`.
synced_panel AS (
    SELECT * FROM prior_panel ANTI JOIN price_features USING (asset, ts_open)
    UNION ALL BY NAME
    SELECT f.*, true AS has_price, has_sentiment IS TRUE AS has_sentiment, 1719828000 AS updated_at,
           p.* EXCLUDE (asset, ts_open, open, high, low, close, volume, volume_usd, log_volume,
                        bar_range, price_momentum_1, price_momentum_6, has_price, has_sentiment,
                        updated_at)
    FROM price_features f LEFT JOIN prior_panel p USING (asset, ts_open)
)
