-- Runs that yield no study-folder files.
WITH a AS (SELECT run_id, max(CAST(NOT is_dir AND contains(split_part(path, '/', 1), 'tuning_db') AS INT)) AS hit
           FROM artifacts GROUP BY run_id)
SELECT r.run_id, e.experiment_name, r.status,
       CASE WHEN a.hit IS NULL THEN 'no artifacts' ELSE 'no matching folder' END AS error
FROM runs r LEFT JOIN experiments e USING (experiment_id) LEFT JOIN a USING (run_id)
WHERE a.hit IS NULL OR a.hit = 0
