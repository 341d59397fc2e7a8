-- Trials of every study in the study files directly inside tuning_db.
WITH sf AS (SELECT DISTINCT run_id, path AS source FROM artifacts WHERE NOT is_dir AND regexp_matches(path, '^tuning_db/[^/]+\.db$'))
SELECT DISTINCT tr.* FROM trials tr JOIN sf ON tr.run_id = sf.run_id AND tr.source = sf.source
