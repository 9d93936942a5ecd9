-- variant: log_rows = parsed_log_rows
-- uses: all_events, current_sessions
SELECT format('sub-{0}/ses-{1}/func/sub-{0}_ses-{1}_task-{2}_run-{3}_events.tsv',
              worker_id, session, label,
              dense_rank() OVER (PARTITION BY worker_id, session, task ORDER BY run_id)) AS path,
       event_idx AS row_idx, run_id, worker_id, session, task, onset, duration, response_time,
       key_press, regexp_replace(trial_id, '[\t\r\n]', ' ', 'g') AS trial_id,
       regexp_replace(if(task = 'ANT', cue || '_' || flanker_type, trial_type),
                      '[\t\r\n]', ' ', 'g') AS trial_type,
       stopped, if(task IN ('stopSignal', 'motorSelectiveStop'), ss_delay, logged_delay) AS ss_delay,
       cti
FROM all_events JOIN current_sessions USING (run_id) JOIN task_catalog USING (task)
JOIN (SELECT run_id, row_idx, ss_delay AS logged_delay FROM log_rows) USING (run_id, row_idx)
WHERE session IS NOT NULL AND regexp_full_match(worker_id, 's[0-9]+')
