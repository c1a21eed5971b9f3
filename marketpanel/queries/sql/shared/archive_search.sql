tweets AS (
    SELECT id, created_at, like_count, if(raw_content <> '', raw_content, content) AS body
    FROM (SELECT DISTINCT ON (id) * FROM tweets_archive WHERE id IS NOT NULL ORDER BY id, seq DESC)
    WHERE lang = 'en' AND is_retweet IS NOT TRUE
      AND epoch_us(created_at) >= epoch_us(DATE '2024-06-01')
      AND epoch_us(created_at) < epoch_us(DATE '2024-07-01')
),
terms AS (SELECT asset, priority, unnest(coalesce(keywords, [asset])) AS term FROM asset_universe)
