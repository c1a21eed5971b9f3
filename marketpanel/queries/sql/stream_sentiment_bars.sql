WITH {{scored}},
{{sentiment}}
SELECT asset, ts_open, platform, post_count, sentiment_mean, sentiment_std, bull_ratio, bear_ratio
FROM sentiment WHERE model_name = 'finbert'
