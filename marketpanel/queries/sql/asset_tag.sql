WITH texts AS (SELECT DISTINCT seq, body FROM reddit_comments),
{{mentions}}
SELECT seq, all_assets[1] AS asset, coalesce(all_assets, []) AS all_assets
FROM texts LEFT JOIN mentions USING (body)
