-- uses: parsed_log_rows
SELECT run_id, row_idx, worker_id, exp_id, trial_id, trial_type, exp_stage, time_elapsed,
       block_duration, stim_duration, rt, key_press, correct_response, correct, condition,
       ss_delay, item_text, response, text
FROM parsed_log_rows
