WITH {{candles}},
bars AS (SELECT * FROM upserted_bars),
{{price_features}},
reached AS (
    SELECT asset, place + unnest(range(7)) AS place
    FROM study_bars SEMI JOIN landed_bars USING (asset, exchange, bar_interval, ts_open)
)
SELECT price_features.* FROM price_features
JOIN study_bars USING (asset, ts_open) SEMI JOIN reached USING (asset, place)
