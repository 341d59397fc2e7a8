-- Own-price effect relative to the category's minimum price.
SELECT s.sku_id, s.date, s.loaded_at, s.category,
       p.price_sensitivity * ((s.price * (1.0::DOUBLE - s.discount_pct / 100.0::DOUBLE)) / p.price_min) AS price_effect
FROM daily_sales s JOIN category_params p ON s.category = p.category
