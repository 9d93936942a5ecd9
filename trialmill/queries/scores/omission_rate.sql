-- uses: due_events, passive_screens
SELECT worker_id, task, count(*) FILTER (due AND passive IS NULL) AS n_eligible,
       count(*) FILTER (due AND passive IS NULL AND CASE task
           WHEN 'surveyMedley' THEN coded_response = 0
           WHEN 'motorSelectiveStop'
               THEN omitted AND trial_type IN ('crit_go', 'noncrit_signal', 'noncrit_nosignal')
           ELSE omitted END) AS n_omitted,
       n_omitted / nullif(n_eligible, 0) AS omission_rate
FROM due_events LEFT JOIN (SELECT *, true AS passive FROM passive_screens) USING (task, trial_id)
GROUP BY worker_id, task
