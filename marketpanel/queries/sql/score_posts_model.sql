WITH posts AS (SELECT * FROM social_posts_raw),
{{word_scores}},
weights AS (
    SELECT platform, post_id, greatest(p, n, 1) AS top,
           exp(p - top) AS up, exp(n - top) AS down, exp(1 - top) AS flat,
           CASE WHEN tokens BETWEEN 1 AND 512 THEN up + down + flat END AS total
    FROM word_scores
)
SELECT platform, post_id, 'model-1' AS run_id, up / total AS score_positive,
       down / total AS score_negative, flat / total AS score_neutral,
       (up - down) / total AS compound, 1719828000::BIGINT AS scored_at
FROM weights
