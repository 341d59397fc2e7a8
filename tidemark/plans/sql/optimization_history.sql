-- The best objective value of each study file's first study, trial by trial.
WITH sf AS (SELECT DISTINCT run_id, path AS source FROM artifacts WHERE NOT is_dir AND regexp_matches(path, '^tuning_db/[^/]+\.db$')),
ft AS (SELECT tr.* FROM trials tr JOIN sf USING (run_id, source) QUALIFY study_seq = min(study_seq) OVER (PARTITION BY run_id, source)),
v AS (SELECT run_id, source, trial_number, min(value) FILTER (WHERE state = 'COMPLETE' AND NOT isnan(value)) AS value FROM ft GROUP BY ALL),
b AS (SELECT *, min(value) OVER w AS best_value, min(value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
      FROM v WINDOW w AS (PARTITION BY run_id, source ORDER BY trial_number)),
n AS (SELECT DISTINCT run_id, experiment_name FROM runs JOIN experiments USING (experiment_id))
SELECT experiment_name, run_id, source, trial_number, value, best_value,
       value IS NOT NULL AND (earlier IS NULL OR value < earlier) AS improved
FROM b LEFT JOIN n USING (run_id)
