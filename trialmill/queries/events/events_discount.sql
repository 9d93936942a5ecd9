-- uses: scan_trials
SELECT run_id, row_idx, onset, duration, response_time, worker_id, key_press, choice AS trial_type,
       choice, small_amount, large_amount, later_delay
FROM scan_trials WHERE task = 'discountFix'
