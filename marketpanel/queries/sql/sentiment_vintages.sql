WITH known AS (
    SELECT asset, floor(post_ts / 14400)::BIGINT * 14400 AS ts_open, platform, post_id, run_id,
           compound, scored_at, greatest(scored_at, ingested_at) AS since
    FROM post_sentiment JOIN scoring_runs USING (run_id) JOIN social_posts_raw USING (platform, post_id)
    WHERE compound IS NOT NULL AND model_name = 'finbert' AND asset IS NOT NULL
),
-- Every version is counted from scratch, from the rows known by then.
counted AS (
    SELECT asset, ts_open, known_from, compound
    FROM (SELECT DISTINCT asset, ts_open, since AS known_from FROM known) JOIN known USING (asset, ts_open)
    WHERE since <= known_from
    QUALIFY row_number() OVER (
        PARTITION BY known_from, platform, post_id ORDER BY scored_at DESC, run_id DESC) = 1
)
SELECT asset, ts_open, known_from, lead(known_from) OVER bar AS known_until,
       row_number() OVER bar AS version, count(*) AS post_count, avg(compound) AS sentiment_mean
FROM counted GROUP BY asset, ts_open, known_from
WINDOW bar AS (PARTITION BY asset, ts_open ORDER BY known_from)
