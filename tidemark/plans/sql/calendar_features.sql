-- Day of week (Monday 0), weekend flag and month per distinct product-day.
SELECT DISTINCT sku_id, date, CAST(isodow(date) - 1 AS INT) AS day_of_week,
       CAST(isodow(date) >= 6 AS INT) AS is_weekend, CAST(month(date) AS INT) AS month
FROM daily_sales
