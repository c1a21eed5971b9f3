clean AS (SELECT * FROM prior_panel WHERE has_price AND has_sentiment AND sentiment_quality = 'high')
