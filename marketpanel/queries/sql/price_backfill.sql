WITH {{candles}},
bars AS (SELECT * FROM backfilled_bars),
{{price_features}}
SELECT *, true AS has_price, false AS has_sentiment, 1719828000::BIGINT AS updated_at
FROM price_features
