SELECT asset, priority IS NOT NULL AS tracked, priority,
       asset || '/USDT' AS pair, asset || 'USDT' AS ticker,
       coalesce(keywords, [asset]) AS keywords, coalesce(subreddits, []) AS subreddits
FROM (SELECT asset FROM asset_universe UNION SELECT asset FROM ohlcv_raw)
LEFT JOIN asset_universe USING (asset)
