-- uses: log_rows
SELECT run_id, row_idx, possible_responses, nullif('none', possible_responses) AS fixation
FROM log_rows WHERE suffix(run_id, '_DPX.csv') AND trial_id = 'fixation'
