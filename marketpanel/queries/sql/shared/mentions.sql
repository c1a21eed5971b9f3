-- Needs `texts(body)`.
mentions AS (
    SELECT body, list(asset ORDER BY priority) AS all_assets
    FROM (SELECT DISTINCT body FROM texts) JOIN asset_universe
        ON CASE WHEN contains(upper(body), asset) THEN regexp_matches(
            body, '(?i)[$#]' || asset || '|(^|[^\pL\pN_])' || asset || '($|[^\pL\pN_])') END
    GROUP BY body
)
