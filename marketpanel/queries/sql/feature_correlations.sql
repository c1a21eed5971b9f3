WITH {{clean}},
features AS (
    SELECT unnest([
        'log_volume', 'price_momentum_1', 'price_momentum_6', 'realized_vol_6', 'bar_range',
        'post_count', 'sentiment_mean', 'sentiment_weighted', 'sentiment_velocity_1',
        'sentiment_velocity_3', 'sentiment_velocity_6', 'sentiment_accel_1', 'bull_ratio',
        'bear_ratio', 'controversy_score']) AS feature
),
cells AS (
    UNPIVOT clean
    ON COLUMNS(* EXCLUDE (asset, ts_open, has_price, has_sentiment, sentiment_quality))
    INTO NAME feature VALUE v
),
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
           CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END
               AS correlation
    FROM cells a JOIN cells b USING (asset, ts_open) GROUP BY ALL
)
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(n, 0) AS n, correlation
FROM features a JOIN features b ON a.feature < b.feature
LEFT JOIN measured m ON m.feature_a = a.feature AND m.feature_b = b.feature
