-- uses: cohort_events, behavior_tasks
SELECT worker_id, unnest((FROM behavior_tasks)) AS task
FROM (SELECT DISTINCT worker_id FROM cohort_events)
