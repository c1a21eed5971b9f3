WITH texts AS (SELECT *, text_body AS body FROM social_posts_raw WHERE platform = 'reddit'),
{{mentions}}
SELECT platform, post_id, asset AS old_asset, all_assets[1] AS new_asset,
       floor(post_ts / 14400)::BIGINT * 14400 AS ts_open
FROM texts LEFT JOIN mentions USING (body) WHERE old_asset IS DISTINCT FROM new_asset
