-- Days missing inside each SKU's span between its first and last reported day.
WITH s AS (SELECT sku_id, min(date) AS lo, max(date) AS hi FROM daily_sales GROUP BY sku_id),
days AS (SELECT sku_id, CAST(t.d AS DATE) AS date FROM s, unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY)) AS t(d))
SELECT sku_id, date FROM days
EXCEPT
SELECT sku_id, date FROM daily_sales
