-- Needs `posts(platform, post_id, text_body)`.
words AS (
    SELECT platform, post_id, unnest(regexp_extract_all(lower(text_body), '[\pL\pN]+')) AS token
    FROM posts
),
word_scores AS (
    SELECT platform, post_id, count(words.token) AS tokens,
           count(*) FILTER (valence > 0) AS positives, count(*) FILTER (valence < 0) AS negatives,
           coalesce(sum(valence) FILTER (valence > 0), 0) AS p,
           coalesce(sum(-valence) FILTER (valence < 0), 0) AS n,
           (p - n) / sqrt((p - n) * (p - n) + 15) AS compound
    FROM posts
    LEFT JOIN words USING (platform, post_id)
    LEFT JOIN sentiment_lexicon USING (token)
    WHERE length(text_body) >= 20 GROUP BY platform, post_id
)
