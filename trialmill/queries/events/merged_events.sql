-- uses: delivered_events
SELECT DISTINCT *, 'stored' AS source FROM task_events
WHERE worker_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM delivered_events)
UNION ALL BY NAME
SELECT *, if(run_id IN (SELECT run_id FROM task_events WHERE worker_id IS NOT NULL),
             'replaced', 'added') AS source
FROM delivered_events
