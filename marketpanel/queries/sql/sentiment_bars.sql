WITH {{scored}},
{{sentiment}}
SELECT asset, ts_open, platform, model_name, post_count, sentiment_mean, sentiment_median,
       sentiment_std, 1719828000::BIGINT AS computed_at
FROM sentiment
