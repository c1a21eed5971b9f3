WITH {{scored}},
centred AS (
    SELECT text_body, compound - avg(compound) OVER () AS excess FROM scored
    WHERE model_name = 'finbert'
),
words AS (
    SELECT excess, unnest(list_distinct(regexp_extract_all(lower(text_body), '[\pL\pN]+'))) AS token
    FROM centred
)
SELECT token, count(*) AS posts, sum(excess) / (count(*) + 20) AS learned_valence,
       valence AS listed_valence
FROM words LEFT JOIN sentiment_lexicon USING (token) GROUP BY ALL HAVING count(*) >= 20
