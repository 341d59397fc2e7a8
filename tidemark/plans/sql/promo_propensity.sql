-- Promotion probability per distinct product-day: 0.4 in peak months, else 0.15.
SELECT DISTINCT sku_id, date, CASE WHEN CASE WHEN month(date) IN (11, 12) THEN 1.3::DOUBLE WHEN month(date) IN (8, 9) THEN 1.15::DOUBLE ELSE 1.0::DOUBLE END > 1 THEN 0.4::DOUBLE ELSE 0.15::DOUBLE END AS promo_probability
FROM daily_sales
