-- Competitor price gap effect, weight 0.1, on the minimum-price scale.
SELECT s.sku_id, s.date, s.loaded_at, s.category,
       0.1::DOUBLE * (s.competitor_price - s.price * (1.0::DOUBLE - s.discount_pct / 100.0::DOUBLE)) / p.price_min AS competitor_effect
FROM daily_sales s JOIN category_params p ON s.category = p.category
