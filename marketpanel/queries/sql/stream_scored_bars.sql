WITH {{scored}},
{{sentiment}}
SELECT asset, ts_open, platform, model_name, post_count, weighted_post_count, sentiment_mean,
       sentiment_median, sentiment_std, sentiment_weighted, sentiment_velocity_1,
       sentiment_velocity_3, sentiment_velocity_6, sentiment_accel_1, bull_ratio, bear_ratio,
       controversy_score, 1719828000::BIGINT AS computed_at
FROM sentiment
