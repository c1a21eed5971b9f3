WITH tweets AS (
    SELECT id, created_at, coalesce(public_metrics.like_count, 0) AS like_count, tweet_text AS body
    FROM (SELECT DISTINCT ON (id) * FROM tweets_api WHERE id IS NOT NULL ORDER BY id, seq DESC)
    WHERE lang = 'en' AND is_retweet IS NOT TRUE
      AND epoch_us(created_at) >= epoch_us(TIMESTAMP '2024-07-01 06:00:00')
),
terms AS (
    SELECT asset, priority, unnest(coalesce(keywords, [asset])[:5]) AS term FROM asset_universe
),
{{matches}}
SELECT asset, id, result_rank, post_ts, like_count FROM matches WHERE result_rank <= 500
