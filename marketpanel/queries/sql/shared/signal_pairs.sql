-- Needs `clean`.
signal_pairs AS (
    SELECT asset, ts_open, signal, horizon, x, y FROM clean
    UNPIVOT (x FOR signal IN (
        sentiment_mean, sentiment_weighted, sentiment_velocity_1, sentiment_velocity_3,
        sentiment_velocity_6, sentiment_accel_1, bull_ratio, bear_ratio, controversy_score))
    UNPIVOT (y FOR horizon IN (ret_1bar, ret_3bar, ret_6bar, ret_12bar))
)
