-- uses: truncated_events
FROM {score_tasks over cohort_events = truncated_events}
