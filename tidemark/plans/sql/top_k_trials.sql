-- Five best finished trials of every study in rank order.
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM trials WHERE state = 'COMPLETE' AND value IS NOT NULL AND NOT isnan(value))
           QUALIFY row_number() OVER (PARTITION BY run_id, source, study_seq, trial_number ORDER BY value) = 1),
r AS (SELECT c.*, CAST(row_number() OVER (PARTITION BY run_id, source, study_seq ORDER BY value, trial_number) AS INT) AS rank FROM c)
SELECT run_id, source, study_seq, rank, study_name, trial_number, value, params FROM r WHERE rank <= 5
