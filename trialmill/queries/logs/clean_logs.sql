-- uses: cleaned_rows
SELECT run_id, row_idx, worker_id, task, experiment_exp_id, trial_id, time_elapsed, block_duration,
       rt, key_press, correct, stopped
FROM cleaned_rows
