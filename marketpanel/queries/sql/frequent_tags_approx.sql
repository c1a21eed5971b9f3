WITH uses AS (
    SELECT platform, post_id, unnest(regexp_extract_all(text_body, '[$#]\pL[\pL\pN_]*')) AS written
    FROM social_posts_raw
),
counts AS (
    SELECT lower(written) AS tag, count(DISTINCT [platform, post_id]) AS posts FROM uses GROUP BY 1
)
SELECT tag, posts, tag[2:] IN (SELECT lower(asset) FROM asset_universe) AS tracked
FROM counts WHERE 200 * posts >= (SELECT sum(posts) FROM counts)
