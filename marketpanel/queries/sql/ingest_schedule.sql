WITH {{candles}},
{{payloads}},
{{mentions}},
{{landed_posts}},
runs(run, run_time, first_day, end_day) AS (
    VALUES (1, 1719655200, DATE '2024-01-01', DATE '2024-06-15'),
           (2, 1719813600, DATE '2024-06-10', DATE '2024-07-01'),
           (3, 1719828000, NULL, NULL)
),
visible AS (
    SELECT * FROM candles JOIN runs ON fetched_at <= run_time
    WHERE exchange = 'binance' AND bar_interval = '4h'
    QUALIFY row_number() OVER (
        PARTITION BY run, asset, ts_open ORDER BY seq DESC, candle_index DESC) = 1
),
backfilled AS (SELECT * FROM visible WHERE run <> 2 AND ts_open >= run_time - 365 * 86400),
loaded AS (
    SELECT * FROM backfilled
    UNION ALL
    SELECT * FROM visible v WHERE run = 2 AND ts_open >= coalesce(
        (SELECT max(ts_open) + 1 FROM backfilled b WHERE b.run = 1 AND b.asset = v.asset),
        run_time - 30 * 86400)
),
held AS (
    SELECT l.* REPLACE (r.run AS run) FROM loaded l JOIN runs r ON l.run <= r.run
    QUALIFY row_number() OVER (PARTITION BY r.run, asset, ts_open ORDER BY l.run DESC) = 1
),
-- Each run's bars are checked as if they were another asset's.
bars AS (SELECT * REPLACE ({'run': run, 'asset': asset} AS asset) FROM held),
{{findings}},
found AS (SELECT asset.run AS run, asset.asset AS asset, ts_open, check_name FROM findings),
offered AS (
    SELECT run, sightings.* FROM sightings JOIN runs ON ingested_at <= run_time
    WHERE source_table = 'reddit_submissions'
       OR source_table = 'tweets_api' AND wanted AND run = 3
       OR source_table = 'tweets_archive' AND post_ts >= epoch(first_day) AND post_ts < epoch(end_day)
          AND seq IN (SELECT seq FROM tweets_archive WHERE lang = 'en' AND is_retweet IS NOT TRUE
                      AND coalesce(like_count, 2) >= 2)
    QUALIFY row_number() OVER (PARTITION BY platform, post_id ORDER BY run, seq) = 1
),
events AS (
    SELECT run, asset, 'loaded' AS kind FROM loaded
    UNION ALL SELECT run, asset, 'held' FROM held
    UNION ALL SELECT run, asset, 'found' FROM found
    UNION ALL SELECT r.run, asset, 'logged' FROM found f JOIN runs r ON f.run <= r.run
              GROUP BY r.run, asset, ts_open, check_name
    UNION ALL SELECT r.run, asset, if(o.run = r.run, platform, 'earlier post')
              FROM offered o JOIN runs r ON o.run <= r.run
)
SELECT run_time::BIGINT AS run_time, asset, count(*) FILTER (kind = 'loaded') AS bars_loaded,
       count(*) FILTER (kind = 'reddit') AS reddit_added,
       count(*) FILTER (kind = 'twitter') AS twitter_added,
       count(*) FILTER (kind = 'found') AS findings, count(*) FILTER (kind = 'held') AS bars,
       count(*) FILTER (kind = 'logged') AS log_rows
FROM events JOIN runs USING (run) WHERE asset IS NOT NULL GROUP BY run_time, asset
