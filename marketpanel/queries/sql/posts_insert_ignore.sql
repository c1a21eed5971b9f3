WITH {{payloads}},
{{mentions}},
{{landed_posts}}
SELECT * FROM social_posts_raw
UNION ALL SELECT * FROM first_sightings ANTI JOIN social_posts_raw USING (platform, post_id)
