WITH RECURSIVE {{last_seen}},
tree AS (
    SELECT id AS root_id, submission_id, parent_id IS NOT NULL AS orphaned, id,
           0::BIGINT AS steps, score, author
    FROM replies r WHERE NOT EXISTS (SELECT 1 FROM replies p WHERE p.id = r.parent_id)
    UNION ALL
    SELECT root_id, tree.submission_id, orphaned, r.id, steps + 1, r.score, r.author
    FROM tree JOIN replies r ON r.parent_id = tree.id
)
SELECT root_id, submission_id, orphaned, count(*) - 1 AS replies, max(steps) AS levels,
       coalesce(sum(score), 0)::BIGINT AS total_score, count(DISTINCT author) AS authors
FROM tree GROUP BY ALL
