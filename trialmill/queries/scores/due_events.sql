-- uses: cohort_events
-- Events, marked as to whether a response was due and whether it was omitted.
SELECT *, coalesce(key_press = -1, false) AS omitted,
       CASE task WHEN 'stopSignal' THEN coalesce(trial_type = 'go', false)
                 WHEN 'motorSelectiveStop'
                     THEN coalesce(trial_type NOT IN ('crit_stop_success', 'crit_stop_failure'),
                                   true)
                 ELSE true END AS due
FROM cohort_events
