-- Top-level artifact entries per run with file counts and bytes.
WITH l AS (SELECT * FROM artifacts QUALIFY row_number() OVER (PARTITION BY run_id, path ORDER BY file_size DESC NULLS LAST) = 1),
e AS (SELECT l.*, split_part(path, '/', 1) AS name FROM l)
SELECT run_id, name, bool_or(path <> name OR is_dir) AS is_dir,
       count(*) FILTER (WHERE NOT is_dir) AS files,
       CAST(coalesce(sum(file_size) FILTER (WHERE NOT is_dir), 0) AS BIGINT) AS bytes
FROM e GROUP BY ALL
