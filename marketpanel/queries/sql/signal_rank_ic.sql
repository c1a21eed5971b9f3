WITH {{clean}},
{{signal_pairs}},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY signal, horizon, ts_open ORDER BY x) AS x_place,
           row_number() OVER (PARTITION BY signal, horizon, ts_open ORDER BY y) AS y_place
    FROM signal_pairs WHERE signal IN ('sentiment_mean', 'sentiment_velocity_1', 'sentiment_accel_1')
),
ranked AS (
    SELECT *, avg(x_place) OVER (PARTITION BY signal, horizon, ts_open, x) AS x_rank,
           avg(y_place) OVER (PARTITION BY signal, horizon, ts_open, y) AS y_rank
    FROM numbered
)
SELECT signal, horizon, ts_open, count(*) AS assets,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x_rank, y_rank) END
           AS rank_ic
FROM ranked GROUP BY ALL HAVING assets >= 5
