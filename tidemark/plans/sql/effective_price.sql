-- Price after the percentage discount.
SELECT sku_id, date, loaded_at, price * (1.0::DOUBLE - discount_pct / 100.0::DOUBLE) AS effective_price
FROM daily_sales
