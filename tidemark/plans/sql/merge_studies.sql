-- Every study of the study files of electronics-laptops and electronics-tablets.
WITH sf AS (SELECT DISTINCT run_id, path AS source FROM artifacts WHERE NOT is_dir AND regexp_matches(path, '^tuning_db/[^/]+\.db$')),
t AS (SELECT DISTINCT tr.* FROM trials tr JOIN sf ON tr.run_id = sf.run_id AND tr.source = sf.source)
SELECT e.experiment_name, t.run_id, t.source, t.study_seq, t.study_name, t.trial_number, t.state, t.value,
       t.params, t.datetime_start, t.datetime_complete
FROM t JOIN runs r ON t.run_id = r.run_id JOIN experiments e ON r.experiment_id = e.experiment_id
WHERE e.experiment_name IN ('electronics-laptops', 'electronics-tablets')
