-- uses: delivered_events
SELECT run_id, task, row_idx, worker_id, onset, duration, response_time, trial_id, trial_type,
       key_press, correct_response, correct, stopped, ss_delay, cti
FROM delivered_events
