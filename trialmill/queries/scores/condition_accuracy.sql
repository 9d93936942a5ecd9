-- uses: level_events
WITH outcomes AS (
    SELECT worker_id, task, level,
           list(if(task IN ('stopSignal', 'motorSelectiveStop'),
                   coalesce(key_press = correct_response, false)::DOUBLE, correct))
               FILTER (run_id IS NOT NULL AND (task <> 'DPX' OR trial_id = 'probe')) AS outcomes
    FROM level_events WHERE task NOT IN ('WATT', 'discountFix') GROUP BY ALL
)
SELECT worker_id, task, level, coalesce(len(outcomes), 0) AS n_trials,
       CASE WHEN n_trials = 0 THEN if(task = 'ANT', NULL, 0)
            WHEN list_count(outcomes) = n_trials THEN list_avg(outcomes) END AS accuracy
FROM outcomes
