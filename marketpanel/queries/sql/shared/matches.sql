-- Needs `tweets` and `terms`.
matches AS (
    SELECT *, floor(epoch_us(created_at) / 1e6)::BIGINT AS post_ts,
           row_number() OVER (PARTITION BY asset ORDER BY created_at DESC, id) AS result_rank
    FROM (
        SELECT DISTINCT asset, priority, tweets.* FROM tweets JOIN terms
            ON CASE WHEN contains(lower(body), lower(term)) THEN regexp_matches(
                body, '(?i)(^|[^\pL\pN_])' || regexp_escape(term) || '($|[^\pL\pN_])') END
    )
)
