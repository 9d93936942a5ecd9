-- uses: scan_trials
SELECT run_id, row_idx, onset, duration, response_time, worker_id, key_press, correct_response,
       correct, cue, flanker_type
FROM scan_trials WHERE task = 'ANT'
