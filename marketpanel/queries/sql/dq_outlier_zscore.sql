WITH checked AS (
    SELECT asset, ts_open, 'price_outlier' AS check_name, price_momentum_1 AS observed
    FROM prior_panel
    UNION ALL SELECT asset, ts_open, 'sentiment_outlier', sentiment_mean FROM prior_panel
)
SELECT asset, ts_open, check_name, 'warn' AS severity, observed,
       (observed - avg(observed) OVER series) / stddev_samp(observed) OVER series AS z_score,
       1719828000::BIGINT AS logged_at
FROM checked WINDOW series AS (PARTITION BY asset, check_name)
QUALIFY count(DISTINCT observed) OVER series > 1 AND abs(z_score) > 4
