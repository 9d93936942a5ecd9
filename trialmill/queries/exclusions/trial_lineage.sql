-- variant: cohort_events = built_cohort
-- uses: log_rows, validate_runs, cleaned_rows, all_events, truncated_events, pair_verdicts
WITH outcomes AS (
    SELECT e.run_id, e.row_idx, list(e.event_idx ORDER BY e.event_idx) AS listed,
           count(*) - count(t.run_id) AS cut, count(t.run_id) FILTER (kept) AS retained
    FROM all_events e
    JOIN pair_verdicts v ON e.worker_id = v.worker_id AND e.task = v.task
    LEFT JOIN truncated_events t ON e.run_id = t.run_id AND e.event_idx = t.row_idx
    GROUP BY e.run_id, e.row_idx
), trials AS (
    SELECT run_id, row_idx, true AS is_trial, time_elapsed AS repaired_time FROM cleaned_rows
)
SELECT run_id, row_idx, worker_id, task,
       CASE WHEN status <> 'ok' THEN status
            WHEN is_trial IS NULL THEN 'not_a_trial'
            WHEN task <> 'WATT' AND repaired_time IS NULL THEN 'untimed'
            WHEN task <> 'WATT' AND repaired_time <= 0 THEN 'before_scan'
            WHEN task = 'twoByTwo' AND trial_id = 'test_start_block' THEN 'block_marker'
            WHEN task = 'motorSelectiveStop' AND run_id NOT IN (SELECT run_id FROM outcomes)
                THEN 'no_stop_or_ignore'
            WHEN cut = len(listed) THEN 'truncated'
            WHEN retained = 0 THEN 'excluded' ELSE 'retained' END AS fate,
       coalesce(listed, []) AS event_idxs, coalesce(cut, 0) AS n_cut, coalesce(retained, 0) AS n_retained
FROM log_rows JOIN (SELECT run_id, task, status FROM validate_runs) USING (run_id)
LEFT JOIN trials USING (run_id, row_idx) LEFT JOIN outcomes USING (run_id, row_idx)
