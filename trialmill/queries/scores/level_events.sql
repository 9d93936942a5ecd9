-- uses: cohort_events, distinct_conditions
-- Each pair's events by level, and one empty row for a level of which it has none.
FROM (SELECT DISTINCT worker_id, task FROM cohort_events) JOIN distinct_conditions USING (task)
LEFT JOIN (SELECT *, CASE task WHEN 'ANT' THEN cue || '_' || flanker_type
                               WHEN 'twoByTwo' THEN switch_type
                               WHEN 'WATT' THEN condition
                               WHEN 'discountFix' THEN choice
                               ELSE trial_type END AS level
           FROM cohort_events) USING (worker_id, task, level)
