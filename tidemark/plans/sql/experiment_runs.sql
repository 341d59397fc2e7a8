-- All runs of the experiment electronics-smartphones, any status.
SELECT r.run_id, r.experiment_id, e.experiment_name, r.run_name, r.status, r.start_time, r.end_time, r.params
FROM runs r JOIN experiments e USING (experiment_id)
WHERE e.experiment_name = 'electronics-smartphones'
