WITH closes AS (
    SELECT asset, ts_close, arg_max(close, ts_open) AS close FROM ohlcv_raw
    WHERE exchange = 'binance' AND bar_interval = '4h' GROUP BY ALL
)
SELECT platform, post_id, p.asset, post_ts,
       CASE WHEN post_ts - b.ts_close <= 28800 THEN b.close END AS price_before,
       CASE WHEN post_ts + 86400 - a.ts_close <= 28800 THEN a.close END AS price_after,
       CASE WHEN price_before > 0 AND price_after > 0 THEN ln(price_after / price_before) END
           AS ret_24h
FROM social_posts_raw p
ASOF LEFT JOIN closes b ON b.asset = p.asset AND post_ts > b.ts_close
ASOF LEFT JOIN closes a ON a.asset = p.asset AND post_ts + 86400 > a.ts_close
WHERE p.asset IS NOT NULL
