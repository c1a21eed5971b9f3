WITH {{archive_search}},
{{matches}},
offers AS (
    SELECT asset, id, rank() OVER (PARTITION BY id ORDER BY priority) AS turn FROM matches
    WHERE result_rank <= 2000 AND coalesce(like_count, 2) >= 2 AND length(body) >= 20
)
SELECT asset, count(matches.id) AS matched, count(turn) AS offered,
       count(*) FILTER (turn = 1) AS credited
FROM asset_universe LEFT JOIN matches USING (asset) LEFT JOIN offers USING (asset, id)
GROUP BY asset
