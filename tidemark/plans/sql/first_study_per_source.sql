-- Trials of the first study of every (run_id, source).
SELECT * FROM (SELECT DISTINCT * FROM trials)
QUALIFY study_seq = min(study_seq) OVER (PARTITION BY run_id, source)
