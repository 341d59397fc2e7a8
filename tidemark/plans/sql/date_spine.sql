-- 1000 consecutive days ending 2025-12-31 for every SKU.
SELECT s.sku_id, CAST(t.d AS DATE) AS date
FROM (SELECT DISTINCT sku_id FROM daily_sales) s,
     unnest(generate_series(TIMESTAMP '2023-04-07', TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS t(d)
