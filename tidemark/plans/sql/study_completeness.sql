-- Trials held per study file against the run's configured number.
WITH sf AS (SELECT DISTINCT run_id, path AS source FROM artifacts WHERE NOT is_dir AND regexp_matches(path, '^tuning_db/[^/]+\.db$')), ft AS (SELECT * FROM (SELECT DISTINCT tr.* FROM trials tr JOIN sf ON tr.run_id = sf.run_id AND tr.source = sf.source) QUALIFY study_seq = min(study_seq) OVER (PARTITION BY run_id, source)),
f AS (SELECT run_id, source, min(study_name) AS study_name, count(DISTINCT trial_number) AS trials,
             count(DISTINCT trial_number) FILTER (WHERE state = 'COMPLETE') AS complete,
             count(DISTINCT trial_number) FILTER (WHERE state = 'PRUNED') AS pruned,
             count(DISTINCT trial_number) FILTER (WHERE state = 'FAIL') AS failed,
             count(DISTINCT trial_number) FILTER (WHERE state = 'RUNNING') AS running
      FROM ft GROUP BY run_id, source),
c AS (SELECT run_id, status, TRY_CAST(CASE WHEN regexp_matches(trim(params['n_trials']), '^[+-]?[0-9]+$') THEN trim(params['n_trials']) END AS INT) AS configured FROM runs)
SELECT f.run_id, f.source, f.study_name, c.status, c.configured, f.trials, f.complete, f.pruned, f.failed, f.running,
       CAST(c.configured - f.trials AS BIGINT) AS missing
FROM f LEFT JOIN c USING (run_id)
