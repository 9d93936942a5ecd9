SELECT DISTINCT * FROM task_events
WHERE worker_id IS NOT NULL AND epoch(received_at) < epoch(DATE '2024-03-01')
