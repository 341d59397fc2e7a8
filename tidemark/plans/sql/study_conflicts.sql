-- Study names that first studies of two or more study files carry.
WITH sf AS (SELECT DISTINCT run_id, path AS source FROM artifacts WHERE NOT is_dir AND regexp_matches(path, '^tuning_db/[^/]+\.db$')), ft AS (SELECT * FROM (SELECT DISTINCT tr.* FROM trials tr JOIN sf ON tr.run_id = sf.run_id AND tr.source = sf.source) QUALIFY study_seq = min(study_seq) OVER (PARTITION BY run_id, source)),
n AS (SELECT study_name FROM (SELECT DISTINCT study_name, run_id, source FROM ft) GROUP BY study_name HAVING count(*) > 1),
f AS (SELECT study_name, run_id, source, count(DISTINCT trial_number) AS n_trials FROM ft
      WHERE study_name IN (SELECT study_name FROM n) GROUP BY ALL)
SELECT f.study_name, f.run_id, f.source, e.experiment_name, f.n_trials
FROM f LEFT JOIN runs r ON f.run_id = r.run_id LEFT JOIN experiments e ON r.experiment_id = e.experiment_id
