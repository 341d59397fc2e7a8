-- Additive demand model per sales row with known category parameters.
SELECT sku_id, date, loaded_at, category, CASE WHEN price IS NULL OR isnan(price) OR competitor_price IS NULL OR isnan(competitor_price) OR marketing_spend IS NULL OR isnan(marketing_spend) OR avg_rating IS NULL OR isnan(avg_rating) OR discount_pct IS NULL OR is_promo IS NULL THEN NULL ELSE base_demand::DOUBLE + base_demand::DOUBLE * (price_sensitivity * ((price * (1.0::DOUBLE - discount_pct / 100.0::DOUBLE)) / price_min)) + base_demand::DOUBLE * (0.1::DOUBLE * (competitor_price - price * (1.0::DOUBLE - discount_pct / 100.0::DOUBLE)) / price_min) + CAST(isodow(date) >= 6 AS INT) * weekend_boost + is_promo * promo_boost + least(greatest(CASE WHEN is_promo = 1 THEN marketing_spend + 0.3::DOUBLE ELSE marketing_spend END, 0.0::DOUBLE), 1.0::DOUBLE) * 100 + (avg_rating - 4.0::DOUBLE) * 50 END AS demand
FROM daily_sales JOIN category_params USING (category)
