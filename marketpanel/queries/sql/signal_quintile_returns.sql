WITH {{clean}},
{{signal_pairs}},
sorted AS (
    SELECT horizon, ts_open, y, count(*) OVER bar AS n,
           5 * (row_number() OVER (bar ORDER BY x, asset) - 1) // n + 1 AS quintile
    FROM signal_pairs WHERE signal = 'sentiment_velocity_1'
    WINDOW bar AS (PARTITION BY horizon, ts_open)
),
per_bar AS (
    SELECT horizon, quintile, ts_open, count(*) AS members, avg(y) AS bar_return
    FROM sorted WHERE n >= 5 GROUP BY ALL
)
SELECT horizon, quintile, count(*) AS bars, sum(members)::BIGINT AS observations,
       avg(bar_return) AS mean_return, stddev_samp(bar_return) AS std_return
FROM per_bar GROUP BY ALL
