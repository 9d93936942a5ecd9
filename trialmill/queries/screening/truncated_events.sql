-- uses: cohort_events, triage_outcomes, zscore_outliers
SELECT e.*
FROM cohort_events e
LEFT JOIN (FROM triage_outcomes SEMI JOIN zscore_outliers USING (worker_id, task)) t
    ON e.worker_id = t.worker_id AND e.task = t.task
QUALIFY n_kept IS NULL
     OR row_number() OVER (PARTITION BY e.worker_id, e.task ORDER BY run_id, row_idx)
        BETWEEN n_trimmed + 1 AND n_trimmed + n_kept
