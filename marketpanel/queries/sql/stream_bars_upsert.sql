WITH {{candles}},
bars AS (SELECT * FROM upserted_bars),
{{price_features}}
SELECT * FROM price_features
