SELECT object_name, object_kind, column_count::BIGINT AS column_count, row_count
FROM (VALUES
    ('ohlcv_raw', 'table', 13, (SELECT count(*) FROM ohlcv_raw)),
    ('social_posts_raw', 'table', 12, (SELECT count(*) FROM social_posts_raw)),
    ('scoring_runs', 'table', 8, (SELECT count(*) FROM scoring_runs)),
    ('post_sentiment', 'table', 8, (SELECT count(*) FROM post_sentiment)),
    ('sentiment_bars', 'table', 18, 0),
    ('research_panel', 'table', 31, (SELECT count(*) FROM prior_panel)),
    ('data_quality_log', 'table', 6, 0),
    ('v_latest_ohlcv', 'view', 13, (SELECT count(DISTINCT asset) FROM ohlcv_raw)),
    ('v_clean_panel', 'view', 31, (WITH {{clean}} SELECT count(*) FROM clean)),
    ('v_coverage_summary', 'view', 8, (SELECT count(DISTINCT asset) FROM prior_panel))
) objects(object_name, object_kind, column_count, row_count)
