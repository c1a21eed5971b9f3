WITH {{clean}},
used AS (SELECT asset, ts_open, sentiment_mean AS x, ret_1bar AS y FROM clean WHERE x + y IS NOT NULL)
SELECT u.asset, u.ts_open, count(*) AS train_rows,
       CASE WHEN min(t.x) = max(t.x) THEN avg(t.y)
            ELSE regr_intercept(t.y, t.x) + regr_slope(t.y, t.x) * u.x END AS forecast,
       avg(t.y) AS baseline, u.y AS actual
FROM used u JOIN used t ON t.asset = u.asset AND t.ts_open <= u.ts_open - 14400
GROUP BY u.asset, u.ts_open, u.x, u.y HAVING count(*) >= 10
