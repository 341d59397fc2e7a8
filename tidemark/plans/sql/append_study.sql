-- The store of electronics-laptops after appending electronics-tablets.
WITH sf AS (SELECT DISTINCT run_id, path AS source FROM artifacts WHERE NOT is_dir AND regexp_matches(path, '^tuning_db/[^/]+\.db$')), ft AS (SELECT * FROM (SELECT DISTINCT tr.* FROM trials tr JOIN sf ON tr.run_id = sf.run_id AND tr.source = sf.source) QUALIFY study_seq = min(study_seq) OVER (PARTITION BY run_id, source)), xt AS (SELECT e.experiment_name, ft.* FROM ft JOIN runs r ON ft.run_id = r.run_id JOIN experiments e ON r.experiment_id = e.experiment_id)
SELECT experiment_name, run_id, source, study_seq, study_name, trial_number, state, value, params, datetime_start, datetime_complete FROM xt WHERE experiment_name IN ('electronics-laptops', 'electronics-tablets')
