WITH {{scored}},
classed AS (SELECT *, if(abs(compound) >= 0.05, sign(compound), 0) AS side FROM scored)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS posts,
       CASE WHEN count(DISTINCT a.compound) > 1 AND count(DISTINCT b.compound) > 1
            THEN corr(a.compound, b.compound) END AS correlation,
       avg(abs(a.compound - b.compound)) AS mean_abs_diff,
       avg((a.side = b.side)::INT) AS same_polarity
FROM classed a JOIN classed b USING (platform, post_id)
WHERE a.model_name < b.model_name GROUP BY ALL
