-- uses: triage_outcomes, zscore_outliers
SELECT worker_id, task, omission_rate, decision, truncation, n_rows, n_kept
FROM triage_outcomes SEMI JOIN zscore_outliers USING (worker_id, task)
