WITH {{candles}},
bars AS (SELECT * FROM backfilled_bars),
panel AS (SELECT asset, ts_open FROM bars),
{{findings}},
{{payloads}},
{{mentions}},
{{landed_posts}},
posts AS (SELECT * FROM ingested WHERE source_table IN ('reddit_submissions', 'tweets_archive')),
{{asset_summary}}
SELECT * FROM asset_summary
