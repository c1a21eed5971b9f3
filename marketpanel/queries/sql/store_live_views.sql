WITH {{candles}},
bars AS (SELECT * FROM upserted_bars),
{{price_features}},
{{synced_panel}},
panel AS (SELECT * FROM synced_panel),
{{scored}},
{{sentiment}},
{{merged_panel}},
latest AS (
    SELECT DISTINCT ON (stage, asset) stage, asset, ts_open AS last_ts, close AS last_close
    FROM (SELECT 1 AS stage, * FROM ohlcv_raw
          UNION ALL BY NAME SELECT unnest([2, 3]) AS stage, * FROM bars)
    ORDER BY stage, asset, ts_open DESC, exchange, bar_interval
),
summary AS (
    SELECT stage, asset,
           count(*) FILTER (has_price AND has_sentiment AND sentiment_quality = 'high') AS clean,
           count(*) AS total_bars, count(*) FILTER (has_price) AS bars_with_price,
           count(*) FILTER (has_sentiment) AS bars_with_sentiment,
           count(*) FILTER (has_price AND has_sentiment) AS bars_complete,
           sign(sum(post_count))
               * ((20 * abs(sum(post_count)) + count(post_count)) // (2 * count(post_count))) / 10
               AS avg_posts_per_bar,
           min(ts_open) AS earliest_bar, max(ts_open) AS latest_bar
    FROM (SELECT 1 AS stage, * FROM prior_panel
          UNION ALL BY NAME SELECT 2 AS stage, * FROM synced_panel
          UNION ALL BY NAME SELECT 3 AS stage, * FROM merged_panel)
    GROUP BY stage, asset
)
SELECT stage::BIGINT AS stage, asset, last_ts, last_close, coalesce(clean, 0) AS clean_rows,
       summary.* EXCLUDE (stage, asset, clean)
FROM latest FULL JOIN summary USING (stage, asset)
