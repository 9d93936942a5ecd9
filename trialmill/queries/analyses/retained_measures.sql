-- uses: retained_cohort
FROM {score_tasks over cohort_events = retained_cohort}
UNION ALL
SELECT worker_id, task, level || '_rt', mean_rt FROM {mean_rt over cohort_events = retained_cohort}
