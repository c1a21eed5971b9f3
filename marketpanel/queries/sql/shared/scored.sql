scored AS (
    SELECT p.*, model_name, run_id, compound, scored_at,
           floor(post_ts / 14400)::BIGINT * 14400 AS ts_open
    FROM social_posts_raw p
    JOIN post_sentiment USING (platform, post_id)
    JOIN scoring_runs USING (run_id)
    WHERE compound IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY platform, post_id, model_name ORDER BY scored_at DESC, run_id DESC) = 1
)
