-- uses: delivered_events, current_sessions
WITH labels AS (
    SELECT label, task FROM task_catalog WHERE task <> 'rest'
), raw_runs AS (
    SELECT run_id, split_part(run_id, '/', -1) AS name, split_part(name, '_', 1) AS worker_id
    FROM (SELECT run_id FROM trial_logs UNION SELECT path FROM raw_files)
), files AS (
    SELECT run_id AS path, 'events' AS kind FROM task_events
    UNION SELECT run_id, 'events' FROM delivered_events
    UNION SELECT path, 'scan' FROM scan_reports
), located AS (
    SELECT worker_id, coalesce(session::VARCHAR, 'n/a') AS session, task, 'raw' AS kind
    FROM raw_runs JOIN labels ON name = worker_id || '_' || label || '.csv'
    LEFT JOIN current_sessions USING (run_id)
    UNION ALL
    SELECT split_part(path, '/', 1)[5:], split_part(path, '/', 2)[5:], task, kind
    FROM files JOIN labels ON contains(split_part(path, '/', 4), '_task-' || label || '_')
    WHERE regexp_full_match(path, 'sub-[^/]*/ses-[^/]*/func/[^/]*')
)
SELECT worker_id, session, task, count(*) FILTER (kind = 'raw') AS n_raw_runs,
       count(*) FILTER (kind = 'events') AS n_event_tables,
       count(*) FILTER (kind = 'scan') AS n_scans,
       CASE WHEN session = 'n/a' THEN 'no_session' WHEN n_scans = 0 THEN 'no_scan'
            WHEN n_event_tables > 0 THEN 'complete' WHEN n_raw_runs > 0 THEN 'unreleased'
            ELSE 'no_behavior' END AS status
FROM located GROUP BY worker_id, session, task
