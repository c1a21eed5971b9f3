WITH {{clean}},
swings AS (
    SELECT asset, ts_open, if(sentiment_velocity_1 > 0, 'surge', 'slump') AS event_kind,
           unnest(generate_series(-6, 12)) AS bar_offset
    FROM clean WHERE abs(sentiment_velocity_1) >= 0.5
),
adjusted AS (
    SELECT asset, ts_open,
           price_momentum_1 - avg(price_momentum_1) OVER (PARTITION BY ts_open) AS abnormal
    FROM prior_panel WHERE price_momentum_1 IS NOT NULL
)
SELECT event_kind, bar_offset, count(*) AS n, avg(abnormal) AS mean_abnormal,
       sum(avg(abnormal)) OVER (PARTITION BY event_kind ORDER BY bar_offset) AS cumulative_abnormal
FROM swings s JOIN adjusted a ON a.asset = s.asset AND a.ts_open = s.ts_open + bar_offset * 14400
GROUP BY event_kind, bar_offset
