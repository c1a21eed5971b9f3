WITH {{scored}},
{{sentiment}}
SELECT asset, ts_open, platform, model_name, post_count, bull_ratio, bear_ratio, controversy_score
FROM sentiment
