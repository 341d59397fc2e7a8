-- The eight features and the label of the latest versions.
WITH latest AS (SELECT * FROM (SELECT DISTINCT * FROM daily_sales) QUALIFY row_number() OVER (PARTITION BY sku_id, date ORDER BY loaded_at DESC, category DESC) = 1),
lv AS (SELECT DISTINCT category, lower(trim(stock_level)) AS lvl FROM latest WHERE stock_level IS NOT NULL),
m AS (SELECT category, lvl, CAST(dense_rank() OVER (PARTITION BY category ORDER BY lvl) - 1 AS INT) AS code FROM lv)
SELECT l.sku_id, l.date, l.price, l.competitor_price, l.discount_pct, l.is_weekend, l.is_promo,
       l.marketing_spend, l.avg_rating, m.code AS stock_code, l.units_sold AS label
FROM latest l LEFT JOIN m ON l.category = m.category AND lower(trim(l.stock_level)) = m.lvl
