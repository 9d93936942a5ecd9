-- uses: build_events, card_screens, tower_parts
SELECT *, NULL::DOUBLE AS risk FROM build_events WHERE task NOT IN ('CCTHot', 'WATT')
UNION ALL
SELECT run_id, event_idx, e.worker_id, e.task, e.experiment_exp_id, onset,
       CASE WHEN c.rt = -1 AND c.trial_id IS DISTINCT FROM 'ITI' THEN NULL ELSE duration END,
       response_time, e.key_press, e.trial_id, NULL, corrected_risk
FROM all_events e JOIN card_screens USING (run_id, row_idx)
JOIN cleaned_rows c USING (run_id, row_idx)
UNION ALL
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY onset NULLS LAST, row_idx, part) - 1,
       worker_id, 'WATT', (SELECT exp_id FROM task_catalog WHERE task = 'WATT'), onset,
       if(lasts_rt, response_time, duration), response_time, key_press, trial_id, NULL, NULL
FROM tower_parts
