-- Needs `payloads` and `mentions`.
sightings AS (
    SELECT source_rank, source_table, seq, wanted, post_id, platform,
           coalesce(query_asset, all_assets[1]) AS asset, source, post_ts,
           left(body, cut) AS text_body, author, upvotes, comments, shares, is_original,
           fetched_at AS ingested_at
    FROM texts LEFT JOIN mentions USING (body) WHERE reject_reason IS NULL
),
first_sightings AS (
    SELECT * EXCLUDE (source_rank, source_table, seq, wanted) FROM sightings
    QUALIFY row_number() OVER (
        PARTITION BY platform, post_id ORDER BY ingested_at, source_rank, seq) = 1
),
first_arrivals AS (
    SELECT * EXCLUDE (source_rank, seq, wanted) FROM sightings
    QUALIFY row_number() OVER (PARTITION BY source_table, post_id ORDER BY seq) = 1
),
ingested AS (
    SELECT * EXCLUDE (source_rank, seq, wanted) REPLACE (1719828000::BIGINT AS ingested_at)
    FROM sightings WHERE wanted
    QUALIFY row_number() OVER (PARTITION BY source_table, post_id ORDER BY seq) = 1
),
added AS (SELECT * FROM ingested ANTI JOIN social_posts_raw USING (platform, post_id))
