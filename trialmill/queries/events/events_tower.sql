-- uses: tower_parts
SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY onset NULLS LAST, row_idx, part) - 1
           AS event_idx,
       row_idx, onset, duration, response_time, worker_id, key_press, trial_id, exp_stage,
       condition, problem_id, (first_move AND staged)::INT AS planning
FROM tower_parts WHERE NOT first_pause
