-- uses: validate_runs, build_events
SELECT run_id, exp_id, task, n_rows,
       coalesce(nullif(status, 'ok'),
                if(task = 'motorSelectiveStop', 'no_stop_or_ignore_trial', 'no_trials')) AS reason
FROM validate_runs ANTI JOIN build_events USING (run_id)
