WITH {{payloads}},
{{mentions}},
{{landed_posts}}
SELECT * FROM first_sightings ANTI JOIN social_posts_raw USING (platform, post_id)
