WITH bars AS (SELECT * FROM ohlcv_raw),
{{price_features}},
{{scored}},
{{sentiment}},
fits AS (
    SELECT model_name, platform, count(*) AS n, count(DISTINCT asset) AS assets,
           corr(sentiment_mean, ret_1bar) AS r, regr_slope(ret_1bar, sentiment_mean) AS b,
           n >= 3 AND count(DISTINCT sentiment_mean) > 1 AND count(DISTINCT ret_1bar) > 1 AS defined
    FROM levels JOIN forward USING (asset, ts_open)
    WHERE post_count >= 5 AND ret_1bar IS NOT NULL GROUP BY model_name, platform
)
SELECT model_name, platform, n, assets, if(defined, r, NULL) AS correlation,
       if(defined, b, NULL) AS slope
FROM fits
