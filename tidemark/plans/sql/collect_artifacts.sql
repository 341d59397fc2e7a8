-- Matching study-folder files of the runs of electronics-smartphones.
WITH l AS (SELECT * FROM artifacts QUALIFY row_number() OVER (PARTITION BY run_id, path ORDER BY file_size DESC NULLS LAST) = 1)
SELECT run_id, path, file_size FROM l
WHERE NOT is_dir AND contains(split_part(path, '/', 1), 'tuning_db')
  AND run_id IN (SELECT r.run_id FROM runs r JOIN experiments e USING (experiment_id)
                 WHERE e.experiment_name = 'electronics-smartphones')
