WITH posts AS (
    SELECT *, CASE WHEN ingested_at <= 1719482400 THEN 1 WHEN ingested_at <= 1719568800 THEN 2
                   ELSE 3 END AS stored_in
    FROM social_posts_raw
),
{{word_scores}},
weights AS (
    SELECT *, greatest(p, n, 1) AS top, exp(p - top) AS up, exp(n - top) AS down,
           exp(1 - top) AS flat, CASE WHEN tokens BETWEEN 1 AND 512 THEN up + down + flat END AS total,
           greatest(stored_in, 2) AS first_try
    FROM word_scores JOIN posts USING (platform, post_id)
)
SELECT platform, post_id, 'lexicon-' || stored_in AS run_id, 1::BIGINT AS attempt,
       if(tokens = 0, 0, positives / tokens) AS score_positive,
       if(tokens = 0, 0, negatives / tokens) AS score_negative,
       1 - score_positive - score_negative AS score_neutral, compound
FROM weights
UNION ALL
SELECT platform, post_id, 'model-' || run, run - first_try + 1, up / total, down / total,
       flat / total, (up - down) / total
FROM weights JOIN (VALUES (2), (3)) runs(run) ON run = first_try OR run > first_try AND total IS NULL
