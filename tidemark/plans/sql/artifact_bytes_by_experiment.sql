-- Stored files and bytes per experiment and top-level folder.
WITH l AS (SELECT * FROM artifacts QUALIFY row_number() OVER (PARTITION BY run_id, path ORDER BY file_size DESC NULLS LAST) = 1)
SELECT e.experiment_name, split_part(l.path, '/', 1) AS folder, count(DISTINCT l.run_id) AS runs,
       count(*) AS files, CAST(sum(l.file_size) AS BIGINT) AS bytes
FROM l JOIN runs r USING (run_id) LEFT JOIN experiments e ON r.experiment_id = e.experiment_id
WHERE NOT l.is_dir
GROUP BY ALL
