WITH {{scored}},
bars AS (
    SELECT asset, ts_open, count(*) AS post_count, sum(compound) AS total FROM scored
    WHERE model_name = 'finbert' AND asset IS NOT NULL GROUP BY ALL
)
SELECT b.asset, b.ts_open, b.post_count,
       sum(e.post_count * pow(0.5, (b.ts_open - e.ts_open) / 86400)) AS decayed_count,
       sum(e.total * pow(0.5, (b.ts_open - e.ts_open) / 86400)) / decayed_count AS decayed_mean
FROM bars b JOIN bars e ON e.asset = b.asset AND e.ts_open <= b.ts_open
GROUP BY b.asset, b.ts_open, b.post_count
