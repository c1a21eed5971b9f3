WITH {{clean}},
steps AS (
    SELECT unnest(['sentiment_mean', 'sentiment_velocity_1', 'sentiment_accel_1']) AS signal, *
    FROM (SELECT ts_open, row_number() OVER (ORDER BY ts_open) AS step FROM prior_panel GROUP BY ts_open)
),
sides AS (
    SELECT *, sign(value - median(value) OVER (PARTITION BY signal, step)) AS side FROM (
        SELECT signal, step, asset, ret_1bar,
               CASE signal WHEN 'sentiment_mean' THEN sentiment_mean
                           WHEN 'sentiment_velocity_1' THEN sentiment_velocity_1
                           ELSE sentiment_accel_1 END AS value
        FROM steps JOIN clean USING (ts_open)
    )
),
weights AS (
    SELECT *, side * 0.5::DOUBLE / count(*) OVER (PARTITION BY signal, step, side) AS weight
    FROM sides WHERE side <> 0
    QUALIFY count(DISTINCT side) OVER (PARTITION BY signal, step) = 2
),
trades AS (
    SELECT signal, step, weight, ret_1bar, abs(coalesce(weight, 0) - coalesce(before, 0)) AS traded
    FROM weights
    FULL JOIN (SELECT signal, step + 1 AS step, asset, weight AS before FROM weights)
        USING (signal, step, asset)
),
totals AS (
    SELECT signal, ts_open, count(*) FILTER (weight > 0) AS longs, count(*) FILTER (weight < 0) AS shorts,
           coalesce(sum(weight * (exp(ret_1bar) - 1)), 0) AS gross_return,
           coalesce(sum(traded), 0) AS turnover, gross_return - 0.001 * turnover AS net_return
    FROM steps LEFT JOIN trades USING (signal, step) GROUP BY signal, ts_open
),
running AS (
    SELECT *, sum(net_return) OVER (PARTITION BY signal ORDER BY ts_open) AS cumulative_return FROM totals
)
SELECT *, greatest(max(cumulative_return) OVER (PARTITION BY signal ORDER BY ts_open), 0)
              - cumulative_return AS drawdown
FROM running
