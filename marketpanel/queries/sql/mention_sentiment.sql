WITH {{scored}},
symbols AS (
    SELECT asset FROM (SELECT asset FROM asset_universe UNION SELECT asset FROM ohlcv_raw)
    WHERE regexp_full_match(asset, '[A-Z0-9]+')
),
credited AS (
    SELECT s.asset, p.asset AS tag, platform, post_id, floor(post_ts / 14400)::BIGINT * 14400 AS ts_open
    FROM social_posts_raw p JOIN symbols s
        ON CASE WHEN contains(upper(text_body), s.asset) THEN regexp_matches(
            text_body, '(?i)[$#]' || s.asset || '|(^|[^\pL\pN_])' || s.asset || '($|[^\pL\pN_])') END
)
SELECT asset, ts_open, count(*) AS posts, count(*) FILTER (tag IS DISTINCT FROM asset) AS filed_elsewhere,
       count(compound) AS scored_posts, avg(compound) AS sentiment_mean,
       count(*) / sum(count(*)) OVER (PARTITION BY ts_open) AS attention_share
FROM credited
LEFT JOIN (SELECT platform, post_id, compound FROM scored WHERE model_name = 'finbert')
    USING (platform, post_id)
GROUP BY asset, ts_open
