-- Seasonal multiplier per distinct product-day.
SELECT DISTINCT sku_id, date, CASE WHEN month(date) IN (11, 12) THEN 1.3::DOUBLE WHEN month(date) IN (8, 9) THEN 1.15::DOUBLE ELSE 1.0::DOUBLE END AS seasonality FROM daily_sales
