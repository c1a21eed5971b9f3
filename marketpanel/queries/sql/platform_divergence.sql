WITH {{scored}},
{{sentiment}}
SELECT asset, ts_open, r.post_count AS reddit_posts, t.post_count AS twitter_posts,
       r.sentiment_mean AS reddit_mean, t.sentiment_mean AS twitter_mean,
       reddit_mean - twitter_mean AS divergence, reddit_posts >= 5 AND twitter_posts >= 5 AS reliable
FROM levels r JOIN levels t USING (asset, ts_open, model_name)
WHERE model_name = 'finbert' AND r.platform = 'reddit' AND t.platform = 'twitter'
