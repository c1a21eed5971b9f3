SELECT *, platform || post_id || text_body || post_ts || ingested_at IS NOT NULL AS valid
FROM social_posts_raw
