SELECT asset, (floor(post_ts / 14400)::BIGINT - back) * 14400 AS window_start, count(*) AS posts,
       count(*) FILTER (is_original) AS original_posts,
       coalesce(sum(upvotes), 0)::BIGINT AS upvotes, coalesce(sum(shares), 0)::BIGINT AS shares
FROM (SELECT *, unnest(range(6)) AS back FROM social_posts_raw WHERE asset IS NOT NULL)
GROUP BY ALL
