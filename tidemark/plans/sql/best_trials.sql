-- Best finished trial of every study (lowest finite value, then lowest trial number).
SELECT run_id, source, study_seq, study_name, trial_number, value, params
FROM (SELECT DISTINCT * FROM trials WHERE state = 'COMPLETE' AND value IS NOT NULL AND NOT isnan(value))
QUALIFY row_number() OVER (PARTITION BY run_id, source, study_seq ORDER BY value, trial_number) = 1
