-- Each product-day's earlier sales, from rows loaded before the day began.
WITH d AS (SELECT DISTINCT sku_id, date FROM daily_sales),
k AS (SELECT d.sku_id, d.date, s.date AS sold, s.units_sold AS units
      FROM d JOIN daily_sales s ON s.sku_id = d.sku_id AND s.date < d.date AND s.loaded_at < CAST(d.date AS TIMESTAMP) AT TIME ZONE 'UTC'
      QUALIFY row_number() OVER (PARTITION BY d.sku_id, d.date, s.date ORDER BY s.loaded_at DESC, s.units_sold DESC NULLS LAST) = 1),
f AS (SELECT sku_id, date, arg_max(units, sold) AS last_units, avg(units) FILTER (WHERE sold >= date - 7) AS mean_units_7,
             avg(units) FILTER (WHERE sold >= date - 28) AS mean_units_28, count(*) FILTER (WHERE sold >= date - 28) AS days_28
      FROM k WHERE units IS NOT NULL GROUP BY ALL)
SELECT sku_id, date, last_units, mean_units_7, mean_units_28, coalesce(days_28, 0) AS days_28 FROM d LEFT JOIN f USING (sku_id, date)
