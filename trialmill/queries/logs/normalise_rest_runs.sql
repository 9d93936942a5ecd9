-- uses: log_rows, logged_ids
SELECT run_id, row_idx,
       replace(trial_id, 'scanner_wait', 'fmri_trigger_wait') AS trial_id,
       replace(trial_type, 'scanner_wait', 'fmri_trigger_wait') AS trial_type,
       replace(text, 'scanner_wait', 'fmri_trigger_wait') AS text,
       replace(response, 'scanner_wait', 'fmri_trigger_wait') AS response
FROM log_rows JOIN logged_ids USING (run_id) WHERE coalesce(logged_id, file_label) = 'rest'
