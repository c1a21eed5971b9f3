WITH {{scored}},
{{sentiment}}
SELECT asset, ts_open, platform, model_name, post_count, weighted_post_count, sentiment_weighted
FROM sentiment
