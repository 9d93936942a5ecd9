-- uses: scan_trials
SELECT run_id, row_idx, onset, duration, response_time, worker_id, key_press, trial_id,
       condition AS trial_type, correct_response, correct
FROM scan_trials WHERE task = 'DPX'
