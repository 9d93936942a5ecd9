-- uses: log_rows
SELECT run_id, last(time_elapsed ORDER BY row_idx) AS scan_start
FROM log_rows WHERE trial_id = 'fmri_trigger_wait' GROUP BY run_id
