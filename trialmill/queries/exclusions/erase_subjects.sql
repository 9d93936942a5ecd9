-- variant: csv_files = model_csv_files
-- uses: cascade_exclusions, csv_cells
WITH files (table_name, path, worker_id) AS (
    SELECT 'trial_logs', run_id, worker_id FROM trial_logs
    UNION ALL SELECT 'task_events', run_id, worker_id FROM task_events
    UNION ALL SELECT 'run_repairs', run_id, NULL FROM run_repairs
    UNION ALL SELECT 'run_sessions', run_id, NULL FROM run_sessions
    UNION ALL SELECT 'raw_files', path, NULL FROM raw_files
    UNION ALL SELECT 'event_files', path, NULL FROM event_files
    UNION ALL SELECT 'scan_reports', path, NULL FROM scan_reports
), owned (table_name, subject, worker_id) AS (
    SELECT table_name, regexp_extract(string_split(path, '/')[-1], '^(?:sub-)?([^_]*)', 1), worker_id
    FROM files
    UNION ALL SELECT 'manual_flags', worker_id, worker_id FROM manual_flags
    UNION ALL SELECT 'scan_reviews', 's' || subject, NULL FROM scan_reviews
    UNION ALL SELECT 'model_files', max(nullif(cell, '')) FILTER (column_name = 'worker_id'), NULL
              FROM csv_cells GROUP BY path, row_idx
), listed AS (
    SELECT worker_id FROM cascade_exclusions WHERE reason = 'missing_more_than_half_the_tasks'
)
SELECT table_name, owner, count(*) AS n_before, count(*) FILTER (goes IS NOT TRUE) AS n_after
FROM (SELECT table_name, coalesce(subject, 'n/a') AS owner,
             coalesce(subject, 'n/a') IN (FROM listed) OR worker_id IN (FROM listed) AS goes
      FROM owned)
GROUP BY ALL
