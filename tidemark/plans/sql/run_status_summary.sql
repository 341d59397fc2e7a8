-- Runs per experiment and status with first and last start times.
SELECT r.experiment_id, r.status, e.experiment_name, count(*) AS runs, min(r.start_time) AS first_start,
       max(r.start_time) AS last_start, count(*) FILTER (WHERE r.end_time IS NULL) AS running_open
FROM runs r LEFT JOIN experiments e USING (experiment_id)
GROUP BY r.experiment_id, r.status, e.experiment_name
