WITH {{coverage}},
bars AS (SELECT * FROM ohlcv_raw),
{{findings}}
SELECT 'bars' AS section, asset, 'all' AS platform, bars AS row_count, earliest, latest
FROM bar_coverage
UNION ALL SELECT 'posts', * FROM post_coverage
UNION ALL SELECT 'issues', 'all', 'all', count(*), NULL, NULL FROM findings
