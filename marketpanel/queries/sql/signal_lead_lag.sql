WITH {{clean}}
SELECT c.asset, bar_offset, count(*) AS n,
       CASE WHEN count(DISTINCT c.sentiment_mean) > 1 AND count(DISTINCT p.price_momentum_1) > 1
            THEN corr(c.sentiment_mean, p.price_momentum_1) END AS correlation
FROM (SELECT *, unnest(generate_series(-12, 12)) AS bar_offset FROM clean) c
JOIN prior_panel p ON p.asset = c.asset AND p.ts_open = c.ts_open + bar_offset * 14400
WHERE c.sentiment_mean IS NOT NULL AND p.price_momentum_1 IS NOT NULL
GROUP BY ALL HAVING n >= 3
