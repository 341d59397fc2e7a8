-- Largest gap between the cumulative shares of each feature's values in a month and a year earlier.
WITH d AS (SELECT DISTINCT * FROM daily_sales),
m AS (SELECT sku_id, date, max(loaded_at) AS mx FROM d GROUP BY ALL),
top AS (SELECT d.* FROM d JOIN m ON d.sku_id = m.sku_id AND d.date = m.date AND d.loaded_at = m.mx),
c AS (SELECT sku_id, date, count(*) AS n FROM top GROUP BY ALL),
l AS (SELECT top.*, c.n > 1 AS conflict FROM top JOIN c USING (sku_id, date)
      QUALIFY row_number() OVER (PARTITION BY sku_id, date ORDER BY category DESC) = 1),
r AS (SELECT l.*, CASE WHEN conflict THEN 'conflict'
        WHEN p.category IS NULL THEN 'unknown_category'
        WHEN price IS NULL OR isnan(price) OR competitor_price IS NULL OR isnan(competitor_price)
          OR marketing_spend IS NULL OR isnan(marketing_spend) OR avg_rating IS NULL OR isnan(avg_rating) THEN 'missing_feature'
        WHEN units_sold IS NULL OR units_sold < 0 THEN 'bad_label'
        WHEN lower(trim(stock_level)) IS NULL OR lower(trim(stock_level)) NOT IN ('low', 'medium', 'high') THEN 'bad_stock_level'
      END AS reason
      FROM l LEFT JOIN (SELECT DISTINCT category FROM category_params) p ON l.category = p.category),
kept AS (SELECT * FROM r WHERE reason IS NULL),
codes AS (SELECT category, lower(trim(stock_level)) AS level, row_number() OVER (PARTITION BY category ORDER BY lower(trim(stock_level))) - 1 AS code
          FROM kept GROUP BY category, lower(trim(stock_level))),
f AS (SELECT kept.category, CAST(date_trunc('month', date) AS DATE) AS month, unnest([
        {'feature': 'price', 'value': price}, {'feature': 'competitor_price', 'value': competitor_price},
        {'feature': 'discount_pct', 'value': discount_pct::DOUBLE}, {'feature': 'is_weekend', 'value': is_weekend::DOUBLE},
        {'feature': 'is_promo', 'value': is_promo::DOUBLE}, {'feature': 'marketing_spend', 'value': marketing_spend},
        {'feature': 'avg_rating', 'value': avg_rating}, {'feature': 'stock_code', 'value': code::DOUBLE},
        {'feature': 'label', 'value': units_sold::DOUBLE}]) AS x
      FROM kept JOIN codes ON kept.category = codes.category AND lower(trim(stock_level)) = level),
v AS (SELECT category, month, x.feature AS feature, x.value AS value FROM f WHERE x.value IS NOT NULL),
b AS (SELECT category, month, feature, value, 0 AS before, 1 AS now FROM v
      UNION ALL SELECT category, CAST(month + INTERVAL 1 YEAR AS DATE), feature, value, 1, 0 FROM v),
t AS (SELECT category, month, feature, value, sum(before) OVER g AS nb, sum(now) OVER g AS nn, sum(before) OVER u AS cb, sum(now) OVER u AS cn FROM b
      WINDOW g AS (PARTITION BY category, month, feature), u AS (PARTITION BY category, month, feature ORDER BY value))
SELECT category, month, feature, CAST(any_value(nb) AS BIGINT) AS n_before, CAST(any_value(nn) AS BIGINT) AS n_now, max(abs(cb / nb - cn / nn)) AS drift
FROM t WHERE nb > 0 AND nn > 0 GROUP BY category, month, feature
