-- Needs `bars`.
bar_steps AS (
    SELECT b.asset, b.ts_open, p.ts_open AS previous_ts,
           b.close / nullif(p.close, 0) AS ratio, (b.ts_open - p.ts_open) / 3600 AS gap
    FROM (SELECT * FROM bars WHERE exchange = 'binance' AND bar_interval = '4h') b
    ASOF JOIN (SELECT * FROM bars WHERE exchange = 'binance' AND bar_interval = '4h') p
        ON b.asset = p.asset AND b.ts_open > p.ts_open
),
gap_findings AS (
    SELECT asset, ts_open, 'price_gap' AS check_name, 'warn' AS severity, ratio AS observed,
           printf('ratio=%.2f', round(ratio, 2)) AS detail, previous_ts
    FROM bar_steps WHERE ratio NOT BETWEEN 0.33 AND 3
    UNION ALL
    SELECT asset, ts_open, 'time_gap', 'warn', gap, printf('gap_hours=%.1f', round(gap, 1)),
           previous_ts
    FROM bar_steps WHERE ts_open - previous_ts >= 28980
),
per_time AS (
    SELECT asset, ts_open, count(*) AS n, bool_or(volume = 0) AS idle,
           min([high - low, high, low]) FILTER (least(open, close) <= 0 OR low > high) AS worst
    FROM bars GROUP BY ALL
),
findings AS (
    SELECT * EXCLUDE (previous_ts) FROM gap_findings
    UNION ALL
    SELECT asset, ts_open, 'zero_volume', 'warn', 0, 'volume=0.0' FROM per_time WHERE idle
    UNION ALL
    SELECT asset, ts_open, 'ohlc_invalid', 'error', worst[1], 'h=' || worst[2] || ' l=' || worst[3]
    FROM per_time WHERE worst IS NOT NULL
    UNION ALL
    SELECT asset, ts_open, 'duplicate_bar', 'error', n, 'count=' || n FROM per_time WHERE n > 1
)
