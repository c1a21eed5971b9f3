WITH {{scored}},
closes AS (SELECT * FROM ohlcv_raw WHERE exchange = 'binance' AND bar_interval = '4h' AND close > 0),
outcomes AS (
    SELECT platform, author, sign(compound) * ln(a.close / b.close) AS outcome
    FROM scored s
    JOIN closes b ON b.asset = s.asset AND b.ts_open = s.ts_open
    JOIN closes a ON a.asset = s.asset AND a.ts_open = s.ts_open + 86400
    WHERE model_name = 'finbert' AND author IS NOT NULL AND abs(compound) >= 0.05
)
SELECT platform, author, count(*) AS calls, count(*) FILTER (outcome > 0) AS hits,
       hits / calls AS hit_rate, avg(outcome) AS mean_outcome
FROM outcomes GROUP BY platform, author HAVING calls >= 5
