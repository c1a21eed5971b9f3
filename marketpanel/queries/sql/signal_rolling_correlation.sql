WITH {{clean}},
used AS (SELECT asset, ts_open, sentiment_mean AS x, ret_1bar AS y FROM clean WHERE x + y IS NOT NULL),
weeks AS (
    SELECT u.asset, u.ts_open, count(*) AS n, corr(w.x, w.y) AS r, regr_slope(w.y, w.x) AS b,
           n >= 10 AND count(DISTINCT w.x) > 1 AND count(DISTINCT w.y) > 1 AS defined
    FROM used u JOIN used w
        ON w.asset = u.asset AND w.ts_open > u.ts_open - 7 * 86400 AND w.ts_open <= u.ts_open
    GROUP BY u.asset, u.ts_open
)
SELECT asset, ts_open, n, if(defined, r, NULL) AS correlation, if(defined, b, NULL) AS slope
FROM weeks
