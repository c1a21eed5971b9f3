WITH {{clean}},
{{signal_pairs}},
lines AS (
    SELECT asset, signal, horizon, count(*) AS n,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
           avg(y) - slope * avg(x) AS intercept, regr_sxx(y, x) AS sxx,
           CASE WHEN count(DISTINCT y) > 1 THEN regr_syy(y, x) END AS syy
    FROM signal_pairs GROUP BY asset, signal, horizon HAVING n >= 3
)
SELECT asset, signal, horizon, n, slope, intercept,
       1 - sum(pow(y - intercept - slope * x, 2)) / any_value(syy) AS r2,
       sqrt(sum(pow(y - intercept - slope * x, 2)) / (n - 2) / any_value(sxx)) AS slope_se
FROM lines JOIN signal_pairs USING (asset, signal, horizon)
GROUP BY asset, signal, horizon, n, slope, intercept
