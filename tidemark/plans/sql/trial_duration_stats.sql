-- Durations of finished trials per experiment, in seconds.
WITH sf AS (SELECT DISTINCT run_id, path AS source FROM artifacts WHERE NOT is_dir AND regexp_matches(path, '^tuning_db/[^/]+\.db$')), ft AS (SELECT * FROM (SELECT DISTINCT tr.* FROM trials tr JOIN sf ON tr.run_id = sf.run_id AND tr.source = sf.source) QUALIFY study_seq = min(study_seq) OVER (PARTITION BY run_id, source)), xt AS (SELECT e.experiment_name, ft.* FROM ft JOIN runs r ON ft.run_id = r.run_id JOIN experiments e ON r.experiment_id = e.experiment_id),
d AS (SELECT experiment_name, (epoch_us(datetime_complete) - epoch_us(datetime_start)) / 1e6 AS s FROM xt
      WHERE state = 'COMPLETE' AND datetime_complete IS NOT NULL)
SELECT experiment_name, count(*) AS n, avg(s) AS mean_s, min(s) AS min_s, max(s) AS max_s, sum(s) AS total_s
FROM d GROUP BY experiment_name
