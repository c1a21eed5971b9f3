-- Without updated_at, which tells only when a row was last written.
WITH {{candles}},
bars AS (SELECT * FROM upserted_bars),
{{price_features}},
{{payloads}},
{{mentions}},
{{landed_posts}},
posts AS (
    SELECT * FROM social_posts_raw
    UNION ALL BY NAME
    SELECT * FROM first_sightings ANTI JOIN social_posts_raw USING (platform, post_id)
),
{{word_scores}},
-- The word list's scores take the place of the study's model.
scored AS (
    SELECT posts.*, 'finbert' AS model_name, compound,
           floor(post_ts / 14400)::BIGINT * 14400 AS ts_open
    FROM posts JOIN word_scores USING (platform, post_id)
),
{{sentiment}},
{{built_panel}}
SELECT * EXCLUDE (updated_at) FROM built_panel
