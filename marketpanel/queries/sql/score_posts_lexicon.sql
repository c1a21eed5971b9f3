WITH posts AS (SELECT * FROM social_posts_raw),
{{word_scores}}
SELECT platform, post_id, 'lexicon-1' AS run_id,
       if(tokens = 0, 0, positives / tokens) AS score_positive,
       if(tokens = 0, 0, negatives / tokens) AS score_negative,
       1 - score_positive - score_negative AS score_neutral,
       compound, 1719828000::BIGINT AS scored_at
FROM word_scores
