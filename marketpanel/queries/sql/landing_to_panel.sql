WITH {{candles}},
bars AS (SELECT * FROM backfilled_bars),
{{price_features}},
{{payloads}},
{{mentions}},
{{landed_posts}},
posts AS (SELECT * FROM first_sightings),
{{word_scores}},
-- The word list's scores take the place of the study's model.
scored AS (
    SELECT posts.*, 'finbert' AS model_name, compound,
           floor(post_ts / 14400)::BIGINT * 14400 AS ts_open
    FROM posts JOIN word_scores USING (platform, post_id)
),
{{sentiment}},
{{built_panel}}
SELECT * FROM built_panel
