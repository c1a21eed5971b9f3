SELECT platform, post_id, asset, post_ts, count(run_id) AS failed_attempts,
       max(scored_at) AS last_attempt_at
FROM social_posts_raw
LEFT JOIN (
    SELECT * FROM post_sentiment JOIN scoring_runs USING (run_id) WHERE model_name = 'finbert'
) USING (platform, post_id)
WHERE length(text_body) >= 20
GROUP BY ALL HAVING count(compound) = 0
