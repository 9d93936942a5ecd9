-- uses: scan_trials
SELECT run_id, row_idx, onset, duration, response_time, worker_id, key_press,
       CASE WHEN ss_trial_type IS DISTINCT FROM 'stop' THEN 'go'
            WHEN stopped THEN 'stop_success' ELSE 'stop_failure' END AS trial_type,
       correct_response, stopped, ss_delay / 1000 AS ss_delay
FROM scan_trials WHERE task = 'stopSignal'
