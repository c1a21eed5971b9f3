WITH {{scored}},
{{sentiment}}
SELECT asset, ts_open, platform, model_name, sentiment_mean, sentiment_velocity_1,
       sentiment_velocity_3, sentiment_velocity_6, sentiment_accel_1
FROM sentiment
