-- Needs `bars`.
study_bars AS (
    SELECT *, row_number() OVER (PARTITION BY asset ORDER BY ts_open) AS place
    FROM bars WHERE exchange = 'binance' AND bar_interval = '4h'
),
lagged_bars AS (
    SELECT b.*, one.close AS close_1, six.close AS close_6
    FROM study_bars b
    LEFT JOIN study_bars one ON one.asset = b.asset AND one.place = b.place - 1
    LEFT JOIN study_bars six ON six.asset = b.asset AND six.place = b.place - 6
),
price_features AS (
    SELECT asset, ts_open, open, high, low, close, volume, volume_usd,
           CASE WHEN volume_usd > 0 THEN ln(volume_usd) END AS log_volume,
           CASE WHEN open <> 0 THEN (high - low) / open END AS bar_range,
           CASE WHEN sign(close) * sign(close_1) = 1 THEN ln(close / close_1) END AS price_momentum_1,
           CASE WHEN sign(close) * sign(close_6) = 1 THEN ln(close / close_6) END AS price_momentum_6
    FROM lagged_bars
),
volatility AS (
    SELECT asset, ts_open, price_momentum_1,
           CASE WHEN count(price_momentum_1) OVER six = 6
                THEN stddev_samp(price_momentum_1) OVER six END AS realized_vol_6
    FROM price_features WINDOW six AS (PARTITION BY asset ORDER BY ts_open ROWS 5 PRECEDING)
),
later_returns AS (
    SELECT b.asset, b.ts_open, k, ln(later.close / b.close) AS ret
    FROM (SELECT *, unnest([1, 3, 6, 12]) AS k FROM study_bars WHERE close > 0) b
    JOIN study_bars later ON later.asset = b.asset AND later.ts_open = b.ts_open + k * 14400
    WHERE later.close > 0 AND later.ingested_at > later.ts_close
),
forward AS (
    SELECT asset, ts_open, close,
           max(ret) FILTER (k = 1) AS ret_1bar, max(ret) FILTER (k = 3) AS ret_3bar,
           max(ret) FILTER (k = 6) AS ret_6bar, max(ret) FILTER (k = 12) AS ret_12bar
    FROM study_bars LEFT JOIN later_returns USING (asset, ts_open) GROUP BY ALL
)
