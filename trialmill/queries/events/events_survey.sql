-- uses: scan_trials
SELECT run_id, row_idx, onset, duration, response_time, worker_id, key_press,
       printf('Q%02d', item_position) AS trial_type, exp_stage, item_text, coded_response
FROM scan_trials LEFT JOIN survey_codebook USING (item_text) WHERE task = 'surveyMedley'
