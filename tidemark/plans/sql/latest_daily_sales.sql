-- Latest version of each (sku_id, date) of the sales feed.
WITH latest AS (SELECT * FROM (SELECT DISTINCT * FROM daily_sales) QUALIFY row_number() OVER (PARTITION BY sku_id, date ORDER BY loaded_at DESC, category DESC) = 1)
SELECT sku_id, category, date, price, competitor_price, discount_pct, is_weekend, is_promo,
       marketing_spend, avg_rating, stock_level, units_sold, loaded_at
FROM latest
