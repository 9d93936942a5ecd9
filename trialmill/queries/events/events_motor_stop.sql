-- uses: scan_trials
WITH motor AS (FROM scan_trials WHERE task = 'motorSelectiveStop'), critical AS (
    SELECT run_id, first(correct_response ORDER BY row_idx) AS critical_key
    FROM motor WHERE condition = 'stop' GROUP BY run_id
), other AS (
    SELECT run_id, first(correct_response ORDER BY row_idx) AS other_key
    FROM motor WHERE condition = 'ignore' GROUP BY run_id
)
SELECT run_id, row_idx, onset, duration, response_time, worker_id, key_press,
       CASE WHEN correct_response = other_key AND ss_trial_type = 'go' THEN 'noncrit_nosignal'
            WHEN correct_response = other_key AND ss_trial_type = 'stop' THEN 'noncrit_signal'
            WHEN correct_response = critical_key AND ss_trial_type = 'go' THEN 'crit_go'
            WHEN correct_response = critical_key AND ss_trial_type = 'stop'
                THEN if(stopped, 'crit_stop_success', 'crit_stop_failure') END AS trial_type,
       correct_response, stopped, ss_delay / 1000 AS ss_delay
FROM motor JOIN critical USING (run_id) JOIN other USING (run_id)
