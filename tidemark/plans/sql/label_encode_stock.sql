-- Per-category codes of the normalised stock levels present, in code-point order.
WITH lv AS (SELECT DISTINCT category, lower(trim(stock_level)) AS lvl FROM daily_sales WHERE stock_level IS NOT NULL),
m AS (SELECT category, lvl, CAST(dense_rank() OVER (PARTITION BY category ORDER BY lvl) - 1 AS INT) AS code FROM lv)
SELECT s.sku_id, s.date, s.loaded_at, s.category, s.stock_level, m.code AS stock_code
FROM daily_sales s LEFT JOIN m ON s.category = m.category AND lower(trim(s.stock_level)) = m.lvl
