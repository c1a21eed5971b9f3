SELECT asset, count(*) AS total_bars, count(*) FILTER (has_price) AS bars_with_price,
       count(*) FILTER (has_sentiment) AS bars_with_sentiment,
       count(*) FILTER (has_price AND has_sentiment) AS bars_complete,
       sign(sum(post_count))
           * ((20 * abs(sum(post_count)) + count(post_count)) // (2 * count(post_count))) / 10
           AS avg_posts_per_bar,
       min(ts_open) AS earliest_bar, max(ts_open) AS latest_bar
FROM prior_panel GROUP BY asset
