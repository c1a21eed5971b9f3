WITH {{candles}},
bars_a AS (SELECT * FROM ohlcv_raw UNION ALL BY NAME SELECT * FROM following_bars),
all_bars AS (SELECT 'a' AS side, * FROM bars_a UNION ALL BY NAME SELECT 'b' AS side, * FROM upserted_bars),
panels AS (
    (WITH bars AS (SELECT * FROM bars_a), {{price_features}},
     {{synced_panel}}
     SELECT 'a' AS side, * FROM synced_panel)
    UNION ALL BY NAME
    (WITH bars AS (SELECT * FROM upserted_bars), {{price_features}},
     {{synced_panel}}
     SELECT 'b' AS side, * FROM synced_panel)
),
objects AS (
    SELECT 'ohlcv_raw' AS object_name, concat_ws('/', exchange, bar_interval, ts_open) AS key, *
    FROM all_bars
    UNION ALL BY NAME
    SELECT 'v_latest_ohlcv' AS object_name, '' AS key, * FROM all_bars
    QUALIFY row_number() OVER (
        PARTITION BY side, asset ORDER BY ts_open DESC, exchange, bar_interval) = 1
    UNION ALL BY NAME
    SELECT 'research_panel' AS object_name, ts_open::VARCHAR AS key, * FROM panels
    UNION ALL BY NAME
    SELECT 'v_clean_panel' AS object_name, ts_open::VARCHAR AS key, * FROM panels
    WHERE has_price AND has_sentiment AND sentiment_quality = 'high'
    UNION ALL BY NAME
    SELECT 'v_coverage_summary' AS object_name, '' AS key, side, asset, count(*) AS total_bars,
           count(*) FILTER (has_price) AS bars_with_price,
           count(*) FILTER (has_sentiment) AS bars_with_sentiment,
           count(*) FILTER (has_price AND has_sentiment) AS bars_complete,
           sign(sum(post_count))
               * ((20 * abs(sum(post_count)) + count(post_count)) // (2 * count(post_count))) / 10
               AS avg_posts_per_bar,
           min(ts_open) AS earliest_bar, max(ts_open) AS latest_bar
    FROM panels GROUP BY side, asset
),
-- One cell for each value that is not null, as text behind its type.
cells AS (
    UNPIVOT (
        SELECT object_name, asset, key, side, 'row' AS present,
               typeof(COLUMNS(* EXCLUDE (object_name, asset, key, side, ingested_at, updated_at)))
                   || COLUMNS(* EXCLUDE (object_name, asset, key, side, ingested_at, updated_at))
        FROM objects
    ) ON COLUMNS(* EXCLUDE (object_name, asset, key, side)) INTO NAME name VALUE value
),
cell_pairs AS (
    SELECT *, try_cast(replace(a, 'DOUBLE', '') AS DOUBLE) AS x,
           try_cast(replace(b, 'DOUBLE', '') AS DOUBLE) AS y,
           coalesce(abs(x - y) > 1e-9 * greatest(abs(x), abs(y)), a IS DISTINCT FROM b) AS differs
    FROM (
        SELECT object_name, asset, key, name, max(value) FILTER (side = 'a') AS a,
               max(value) FILTER (side = 'b') AS b
        FROM cells GROUP BY ALL
    )
),
row_pairs AS (
    SELECT object_name, asset, count(a) > 0 AS in_a, count(b) > 0 AS in_b,
           if(in_a AND in_b, list(name) FILTER (differs), NULL) AS changed
    FROM cell_pairs GROUP BY object_name, asset, key
)
SELECT object_name, asset, count(*) FILTER (NOT in_b) AS only_a, count(*) FILTER (NOT in_a) AS only_b,
       count(*) FILTER (in_a AND in_b) - count(changed) AS equal_rows,
       count(changed) AS differing_rows,
       list_sort(list_distinct(flatten(list(changed)))) AS changed_columns
FROM row_pairs GROUP BY object_name, asset
