SELECT DISTINCT * FROM task_events WHERE worker_id IS NOT NULL
