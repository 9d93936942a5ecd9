-- uses: all_events
SELECT run_id, event_idx, worker_id, task, experiment_exp_id, onset, duration, response_time,
       key_press, trial_id, trial_type
FROM all_events
