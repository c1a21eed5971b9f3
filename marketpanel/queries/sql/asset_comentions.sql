WITH texts AS (SELECT [platform, post_id] AS post, text_body AS body FROM social_posts_raw),
{{mentions}},
named AS (
    SELECT post, asset, priority, count(*) OVER (PARTITION BY asset) AS posts
    FROM (SELECT post, unnest(all_assets) AS asset FROM texts JOIN mentions USING (body))
    JOIN asset_universe USING (asset)
)
SELECT a.asset AS asset_a, b.asset AS asset_b, count(*) AS posts_both,
       a.posts AS posts_a, b.posts AS posts_b,
       count(*) * (SELECT count(DISTINCT post) FROM named) / (a.posts * b.posts) AS lift
FROM named a JOIN named b ON a.post = b.post AND a.priority < b.priority
GROUP BY a.asset, b.asset, a.posts, b.posts
