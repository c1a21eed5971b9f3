SELECT seq, fetched_at, asset, exchange, bar_interval,
       generate_subscripts(candles, 1) - 1 AS candle_index, unnest(candles) AS candle
FROM candle_pages
