SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY row_idx) - 1 AS event_idx,
       onset, duration, response_time,
       nullif(nullif(worker_id, ''), 'n/a') AS worker_id,
       nullif(nullif(trial_id, ''), 'n/a') AS trial_id,
       nullif(nullif(trial_type, ''), 'n/a') AS trial_type,
       key_press, correct, stopped, ss_delay, gain_probability
FROM (SELECT DISTINCT * FROM task_events)
