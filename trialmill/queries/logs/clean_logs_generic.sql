-- uses: log_rows, logged_ids
WITH filled AS (
    SELECT DISTINCT run_id, row_idx
    FROM (SELECT run_id, row_idx, COLUMNS(* EXCLUDE (
              run_id, row_idx, worker_id, view_history, trial_index, internal_node_id,
              stim_duration, block_duration, feedback_duration, timing_post_trial, exp_id))::VARCHAR
          FROM log_rows)
    UNPIVOT (cell FOR name IN (COLUMNS(* EXCLUDE (run_id, row_idx))))
)
SELECT run_id, row_idx, logged_id AS experiment_exp_id, trial_id, trial_type, time_elapsed, rt,
       key_press
FROM log_rows l JOIN logged_ids USING (run_id) JOIN filled USING (run_id, row_idx)
WHERE NOT EXISTS (FROM drop_rules d WHERE d.exp_id = logged_id AND d.trial_id = l.trial_id)
