-- uses: omission_rate, triage_outliers, truncated_events
SELECT worker_id, task, b.omission_rate AS rate_before, a.omission_rate,
       coalesce(n_rows - n_kept, 0) AS rows_removed,
       CASE WHEN n_kept = 0 THEN NULL
            WHEN task IN ('CCTHot', 'discountFix', 'WATT', 'surveyMedley') THEN a.omission_rate
            WHEN t.truncation IS NOT NULL THEN rate_before
            WHEN task NOT IN (SELECT task FROM triage_outliers) THEN rate_before
       END AS overall_omission_rate,
       CASE WHEN n_kept > 0 AND task NOT IN ('CCTHot', 'discountFix', 'WATT', 'surveyMedley')
            THEN t.truncation END AS truncation
FROM omission_rate b
LEFT JOIN {omission_rate over cohort_events = truncated_events} a USING (worker_id, task)
LEFT JOIN triage_outliers t USING (worker_id, task)
