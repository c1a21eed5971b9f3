SELECT DISTINCT ON (platform, post_id, model_name) platform, post_id, model_name,
       if(compound IS NULL, NULL, s.run_id) AS run_id, compound,
       if(compound IS NULL, NULL, s.scored_at) AS scored_at, count(*) OVER post AS attempts,
       attempts - count(compound) OVER post AS failures
FROM post_sentiment s JOIN scoring_runs USING (run_id)
WINDOW post AS (PARTITION BY platform, post_id, model_name)
ORDER BY platform, post_id, model_name, compound IS NULL, s.scored_at DESC, s.run_id DESC
