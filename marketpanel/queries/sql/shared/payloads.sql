payloads AS (
    SELECT 1 AS source_rank, 'reddit_submissions' AS source_table, seq, fetched_at,
           id AS native_id, id AS post_id, 'reddit' AS platform, NULL::VARCHAR AS query_asset,
           subreddit AS source, trunc(created_utc)::BIGINT AS post_ts,
           regexp_replace(concat(title, ' ', selftext),
                          '^[\pZ\t-\r\x1c-\x1f\x{85}]+|[\pZ\t-\r\x1c-\x1f\x{85}]+$', '', 'g') AS body,
           4000 AS cut, author, score AS upvotes, num_comments AS comments, 0::BIGINT AS shares,
           true AS is_original, true AS wanted
    FROM reddit_submissions
    UNION
    SELECT 2, 'reddit_comments', seq, fetched_at, id, 'c_' || id, 'reddit', NULL, subreddit,
           trunc(created_utc)::BIGINT, coalesce(body, ''), 2000, author, score, 0, 0, false,
           reply_depth = 0
    FROM reddit_comments
    UNION
    SELECT 3, 'tweets_archive', seq, fetched_at, id::VARCHAR, id::VARCHAR, 'twitter', query_asset,
           tweet_user.username, floor(epoch_us(created_at) / 1e6)::BIGINT AS second,
           CASE WHEN raw_content <> '' THEN raw_content ELSE coalesce(content, '') END, 1000,
           tweet_user.username, coalesce(like_count, 0), coalesce(reply_count, 0),
           coalesce(retweet_count, 0), true,
           lang = 'en' AND is_retweet IS NOT TRUE AND coalesce(like_count, 2) >= 2
               AND second >= epoch(DATE '2024-06-01') AND second < epoch(DATE '2024-07-01')
    FROM tweets_archive
    UNION
    SELECT 4, 'tweets_api', seq, fetched_at, id::VARCHAR, id::VARCHAR, 'twitter', query_asset,
           author_id::VARCHAR, floor(epoch_us(created_at) / 1e6)::BIGINT AS second,
           coalesce(tweet_text, ''), 1000, author_id::VARCHAR,
           coalesce(public_metrics.like_count, 0), coalesce(public_metrics.reply_count, 0),
           coalesce(public_metrics.retweet_count, 0), true,
           lang = 'en' AND is_retweet IS NOT TRUE AND second >= 1719828000 - 4 * 3600
    FROM tweets_api
),
texts AS (
    SELECT *, CASE WHEN native_id IS NULL THEN 'missing_id'
                   WHEN post_ts IS NULL THEN 'missing_time'
                   WHEN length(body) < 20 AND source_table <> 'tweets_api' THEN 'too_short'
              END AS reject_reason
    FROM payloads
)
