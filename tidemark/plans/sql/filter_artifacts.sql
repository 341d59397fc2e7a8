-- Listed files whose top-level folder name contains tuning_db.
WITH l AS (SELECT * FROM artifacts QUALIFY row_number() OVER (PARTITION BY run_id, path ORDER BY file_size DESC NULLS LAST) = 1)
SELECT run_id, path, file_size FROM l WHERE NOT is_dir AND contains(split_part(path, '/', 1), 'tuning_db')
