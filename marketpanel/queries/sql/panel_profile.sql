SELECT asset, feature, count(v) AS n, count(*) - count(v) AS missing, avg(v) AS mean_value,
       stddev_samp(v) AS std_value, min(v) AS min_value, median(v) AS median_value,
       max(v) AS max_value
FROM prior_panel UNPIVOT INCLUDE NULLS (v FOR feature IN (
    ret_1bar, ret_3bar, ret_6bar, ret_12bar, log_volume, realized_vol_6, bar_range, post_count,
    sentiment_mean, sentiment_velocity_1, sentiment_accel_1, controversy_score))
GROUP BY ALL
