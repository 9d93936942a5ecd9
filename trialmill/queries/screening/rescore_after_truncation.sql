-- uses: final_scores, score_tasks, triage_outliers
SELECT worker_id, task, metric, f.value, s.value AS value_before,
       coalesce(n_kept < n_rows, false) AS was_cut
FROM final_scores f LEFT JOIN score_tasks s USING (worker_id, task, metric)
LEFT JOIN triage_outliers USING (worker_id, task)
