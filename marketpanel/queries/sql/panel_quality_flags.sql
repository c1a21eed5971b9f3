WITH bars AS (SELECT * FROM ohlcv_raw),
{{findings}},
checked AS (
    SELECT asset, ts_open, coalesce(failed, []) AS checks,
           list_has_any(checks, ['ohlc_invalid', 'price_gap']) AS suspect,
           row_number() OVER (PARTITION BY asset ORDER BY ts_open) AS place
    FROM bars LEFT JOIN (
        SELECT asset, ts_open, list(check_name ORDER BY check_name) AS failed
        FROM findings GROUP BY ALL
    ) USING (asset, ts_open)
    WHERE exchange = 'binance' AND bar_interval = '4h'
)
SELECT asset, ts_open, checks,
       EXISTS (SELECT 1 FROM checked o WHERE o.asset = b.asset AND o.suspect
               AND b.place - o.place BETWEEN 0 AND 6) AS features_suspect,
       EXISTS (SELECT 1 FROM checked o WHERE o.asset = b.asset AND 'time_gap' IN o.checks
               AND b.place - o.place BETWEEN 0 AND 5) AS spans_gap,
       EXISTS (SELECT 1 FROM checked o WHERE o.asset = b.asset AND (o.suspect OR b.suspect)
               AND o.ts_open - b.ts_open IN (14400, 43200, 86400, 172800)) AS returns_suspect
FROM checked b
