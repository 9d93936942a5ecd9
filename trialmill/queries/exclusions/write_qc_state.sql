-- uses: cohort_events, staged_ledger, behavior_tasks
WITH flagged AS (
    SELECT stage, worker_id, list({task: task, reasons: reasons} ORDER BY task) AS flags,
           list(task) AS lost
    FROM (SELECT stage, worker_id, task, list(reason ORDER BY reason) AS reasons
          FROM staged_ledger GROUP BY ALL)
    GROUP BY ALL
), enrolled AS (
    SELECT unnest(['behavior', 'scan_review']) AS stage, worker_id, (FROM behavior_tasks) AS tasks
    FROM (SELECT DISTINCT worker_id FROM cohort_events)
)
SELECT stage, worker_id, coalesce(flags, []) AS flags,
       [task FOR task IN tasks IF NOT list_contains(coalesce(lost, []), task)] AS retained
FROM enrolled FULL JOIN flagged USING (stage, worker_id)
