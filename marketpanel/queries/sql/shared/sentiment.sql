-- Needs `scored`.
engaged AS (
    SELECT *, greatest(coalesce(upvotes, 0), 0) AS u, greatest(coalesce(comments, 0), 0) AS c,
           greatest(coalesce(shares, 0), 0) AS s
    FROM scored WHERE asset IS NOT NULL
),
levels AS (
    SELECT asset, ts_open, coalesce(engaged.platform, 'all') AS platform, model_name,
           count(*) AS post_count, sum(1 + ln(1 + u + c + s)) AS weighted_post_count,
           avg(compound) AS sentiment_mean, median(compound) AS sentiment_median,
           stddev_samp(compound) AS sentiment_std,
           sum(compound * (1 + u)) / sum(1 + u) AS sentiment_weighted,
           avg((compound >= 0.05)::INT) AS bull_ratio, avg((compound <= -0.05)::INT) AS bear_ratio
    FROM engaged GROUP BY asset, ts_open, model_name, ROLLUP (engaged.platform)
),
velocities AS (
    SELECT b.*, 4 * b.bull_ratio * b.bear_ratio AS controversy_score,
           b.sentiment_mean - one.sentiment_mean AS sentiment_velocity_1,
           b.sentiment_mean - three.sentiment_mean AS sentiment_velocity_3,
           b.sentiment_mean - six.sentiment_mean AS sentiment_velocity_6
    FROM levels b
    LEFT JOIN (SELECT * REPLACE (ts_open + 14400 AS ts_open) FROM levels) one
        USING (asset, platform, model_name, ts_open)
    LEFT JOIN (SELECT * REPLACE (ts_open + 43200 AS ts_open) FROM levels) three
        USING (asset, platform, model_name, ts_open)
    LEFT JOIN (SELECT * REPLACE (ts_open + 86400 AS ts_open) FROM levels) six
        USING (asset, platform, model_name, ts_open)
),
sentiment AS (
    SELECT b.*, b.sentiment_velocity_1 - one.sentiment_velocity_1 AS sentiment_accel_1
    FROM velocities b
    LEFT JOIN (SELECT * REPLACE (ts_open + 14400 AS ts_open) FROM velocities) one
        USING (asset, platform, model_name, ts_open)
),
signals AS (
    SELECT asset, ts_open, post_count, sentiment_mean, sentiment_weighted, sentiment_velocity_1,
           sentiment_velocity_3, sentiment_velocity_6, sentiment_accel_1, bull_ratio, bear_ratio,
           controversy_score
    FROM sentiment WHERE platform = 'all' AND model_name = 'finbert'
)
