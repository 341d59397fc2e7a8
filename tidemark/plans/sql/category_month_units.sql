-- Expected against sold units per category and month over the latest versions.
WITH latest AS (SELECT * FROM (SELECT DISTINCT * FROM daily_sales) QUALIFY row_number() OVER (PARTITION BY sku_id, date ORDER BY loaded_at DESC, category DESC) = 1),
d AS (SELECT latest.*, CASE WHEN price IS NULL OR isnan(price) OR competitor_price IS NULL OR isnan(competitor_price) OR marketing_spend IS NULL OR isnan(marketing_spend) OR avg_rating IS NULL OR isnan(avg_rating) OR discount_pct IS NULL OR is_promo IS NULL THEN NULL ELSE base_demand::DOUBLE + base_demand::DOUBLE * (price_sensitivity * ((price * (1.0::DOUBLE - discount_pct / 100.0::DOUBLE)) / price_min)) + base_demand::DOUBLE * (0.1::DOUBLE * (competitor_price - price * (1.0::DOUBLE - discount_pct / 100.0::DOUBLE)) / price_min) + CAST(isodow(date) >= 6 AS INT) * weekend_boost + is_promo * promo_boost + least(greatest(CASE WHEN is_promo = 1 THEN marketing_spend + 0.3::DOUBLE ELSE marketing_spend END, 0.0::DOUBLE), 1.0::DOUBLE) * 100 + (avg_rating - 4.0::DOUBLE) * 50 END AS demand FROM latest JOIN category_params USING (category)),
e AS (SELECT d.*, CASE WHEN demand IS NULL THEN NULL ELSE CAST(floor(greatest(demand * CASE WHEN month(date) IN (11, 12) THEN 1.3::DOUBLE WHEN month(date) IN (8, 9) THEN 1.15::DOUBLE ELSE 1.0::DOUBLE END * CASE WHEN lower(trim(stock_level)) = 'low' THEN 1.1::DOUBLE WHEN lower(trim(stock_level)) = 'high' THEN 0.95::DOUBLE ELSE 1.0::DOUBLE END, 0.0::DOUBLE)) AS BIGINT) END AS expected_units FROM d)
SELECT category, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_rows,
       CAST(sum(units_sold) AS BIGINT) AS units_sold, CAST(sum(expected_units) AS BIGINT) AS expected_units,
       count(expected_units) AS n_expected
FROM e GROUP BY ALL
