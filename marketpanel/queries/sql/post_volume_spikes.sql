WITH counts AS (
    SELECT asset, floor(post_ts / 14400)::BIGINT * 14400 AS ts_open, count(*) AS post_count
    FROM social_posts_raw WHERE asset IS NOT NULL GROUP BY ALL
),
baselines AS (
    SELECT b.asset, b.ts_open, b.post_count, avg(coalesce(e.post_count, 0)) AS baseline_mean,
           stddev_samp(coalesce(e.post_count, 0)) AS baseline_std
    FROM (SELECT *, unnest(generate_series(1, 42)) AS back FROM counts WHERE post_count >= 5) b
    LEFT JOIN counts e ON e.asset = b.asset AND e.ts_open = b.ts_open - back * 14400
    GROUP BY ALL
)
SELECT *, (post_count - baseline_mean) / nullif(baseline_std, 0) AS z_score
FROM baselines WHERE post_count - baseline_mean > 4 * baseline_std
