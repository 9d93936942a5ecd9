WITH later AS (
    SELECT worker_id, task, count(DISTINCT (run_id, row_idx)) AS n
    FROM task_events WHERE epoch(received_at) >= epoch(DATE '2024-03-01') GROUP BY ALL
)
SELECT worker_id, task, reason, b.stage AS stage_before, a.stage AS stage_after,
       CASE WHEN b.stage IS NULL THEN 'added' WHEN a.stage IS NULL THEN 'lifted'
            ELSE 'standing' END AS change,
       coalesce(n, 0) AS n_new_events
FROM {frozen_ledger} b FULL JOIN {exclusion_ledger} a USING (worker_id, task, reason)
LEFT JOIN later USING (worker_id, task)
