SELECT run_id, count(DISTINCT row_idx) AS n_rows, max(row_idx) + 1 - n_rows AS n_missing,
       last(time_elapsed ORDER BY row_idx) FILTER (trial_id = 'fmri_trigger_wait') AS trigger_time,
       coalesce(last(trial_id ORDER BY row_idx) = 'end', false) AS ended,
       ended AND n_missing = 0 AS complete,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM trial_logs GROUP BY run_id
