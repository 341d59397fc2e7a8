-- Product-days known, corrected since and new since the start of each tuning run.
WITH r AS (SELECT DISTINCT run_id, start_time, unnest(from_json(params['category'], '["VARCHAR"]')) AS category FROM runs
           WHERE json_valid(params['category']) AND json_type(params['category']) = 'ARRAY'),
d AS (SELECT category, sku_id, date, min(loaded_at) AS first_load, max(loaded_at) AS last_load FROM daily_sales GROUP BY ALL)
SELECT run_id, r.category, count(*) FILTER (WHERE first_load <= start_time) AS known_days,
       count(*) FILTER (WHERE first_load <= start_time AND last_load > start_time) AS corrected_days,
       count(*) FILTER (WHERE first_load > start_time) AS new_days
FROM r LEFT JOIN d USING (category) GROUP BY run_id, r.category
