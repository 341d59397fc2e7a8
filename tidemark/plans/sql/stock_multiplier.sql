-- Demand multiplier of the normalised stock level.
SELECT sku_id, date, loaded_at, stock_level, CASE WHEN lower(trim(stock_level)) = 'low' THEN 1.1::DOUBLE WHEN lower(trim(stock_level)) = 'high' THEN 0.95::DOUBLE ELSE 1.0::DOUBLE END AS stock_multiplier FROM daily_sales
