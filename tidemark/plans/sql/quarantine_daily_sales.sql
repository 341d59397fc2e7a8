-- Product-days whose latest version fails validation, with the first failing check.
WITH d AS (SELECT DISTINCT * FROM daily_sales),
m AS (SELECT sku_id, date, max(loaded_at) AS mx FROM d GROUP BY ALL),
top AS (SELECT d.* FROM d JOIN m ON d.sku_id = m.sku_id AND d.date = m.date AND d.loaded_at = m.mx),
c AS (SELECT sku_id, date, count(*) AS n FROM top GROUP BY ALL),
l AS (SELECT top.*, c.n > 1 AS conflict FROM top JOIN c USING (sku_id, date)
      QUALIFY row_number() OVER (PARTITION BY sku_id, date ORDER BY category DESC) = 1),
r AS (SELECT l.*, CASE WHEN conflict THEN 'conflict'
        WHEN p.category IS NULL THEN 'unknown_category'
        WHEN price IS NULL OR isnan(price) OR competitor_price IS NULL OR isnan(competitor_price)
          OR marketing_spend IS NULL OR isnan(marketing_spend) OR avg_rating IS NULL OR isnan(avg_rating) THEN 'missing_feature'
        WHEN units_sold IS NULL OR units_sold < 0 THEN 'bad_label'
        WHEN lower(trim(stock_level)) IS NULL OR lower(trim(stock_level)) NOT IN ('low', 'medium', 'high') THEN 'bad_stock_level'
      END AS reason
      FROM l LEFT JOIN (SELECT DISTINCT category FROM category_params) p ON l.category = p.category),
kept AS (SELECT * FROM r WHERE reason IS NULL)
SELECT sku_id, date, loaded_at, reason FROM r WHERE reason IS NOT NULL
