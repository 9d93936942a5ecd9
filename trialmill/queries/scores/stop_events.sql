-- uses: cohort_events
SELECT *, if(task = 'stopSignal', '', 'crit_') AS prefix, trial_type = prefix || 'go' AS is_go,
       trial_type = prefix || 'stop_success' AS is_success,
       is_success OR trial_type = prefix || 'stop_failure' AS is_stop
FROM cohort_events WHERE task IN ('stopSignal', 'motorSelectiveStop')
