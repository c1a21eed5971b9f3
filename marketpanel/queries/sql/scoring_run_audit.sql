SELECT run_id, model_name IS NOT NULL AS registered, model_name, model_version, started_at,
       completed_at, count(compound) AS posts_scored, count(scored_at) - count(compound) AS errors,
       count(scored_at) - count(post_ts) AS unknown_posts, params_json
FROM post_sentiment
LEFT JOIN social_posts_raw USING (platform, post_id)
FULL JOIN scoring_runs USING (run_id)
GROUP BY ALL
