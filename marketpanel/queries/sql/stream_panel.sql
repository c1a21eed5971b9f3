WITH {{candles}},
posts AS (
    SELECT DISTINCT ON (id) 'twitter' AS platform, id AS post_id, query_asset AS asset,
           floor(epoch_us(created_at) / 14400e6)::BIGINT * 14400 AS ts_open,
           left(tweet_text, 1000) AS text_body
    FROM tweets_api
    WHERE id IS NOT NULL AND created_at IS NOT NULL AND lang = 'en' AND is_retweet IS NOT TRUE
      AND length(tweet_text) >= 20
    ORDER BY id, seq
),
{{word_scores}},
moods AS (
    SELECT asset, ts_open, count(*) AS post_count, avg(compound) AS sentiment_mean
    FROM posts JOIN word_scores USING (platform, post_id) GROUP BY ALL
)
SELECT asset, ts_open, close, post_count, sentiment_mean,
       CASE WHEN post_count >= 5 THEN 'high' WHEN post_count >= 1 THEN 'low' ELSE 'missing' END
           AS sentiment_quality
FROM (SELECT * FROM landed_bars WHERE exchange = 'binance' AND bar_interval = '4h')
FULL JOIN moods USING (asset, ts_open)
