WITH {{scored}},
earlier AS (
    SELECT DISTINCT ON (platform, post_id) platform, post_id, run_id, compound
    FROM social_posts_raw
    JOIN post_sentiment USING (platform, post_id)
    JOIN scoring_runs USING (run_id)
    WHERE model_name = 'finbert' AND compound IS NOT NULL
      AND ingested_at <= 1719482400 AND scored_at <= 1719482400
    ORDER BY platform, post_id, scored_at DESC, run_id DESC
)
SELECT asset, ts_open, count(o.run_id) AS old_post_count, count(*) AS post_count,
       avg(o.compound) AS old_sentiment_mean, avg(n.compound) AS sentiment_mean
FROM scored n LEFT JOIN earlier o USING (platform, post_id)
WHERE model_name = 'finbert' AND asset IS NOT NULL
GROUP BY ALL HAVING bool_or(o.run_id IS DISTINCT FROM n.run_id)
