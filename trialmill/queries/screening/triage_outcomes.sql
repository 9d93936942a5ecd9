-- uses: omission_rate, planned_cuts
-- What triage does with each pair, should it have an outlier.
SELECT worker_id, task, streak_length, o.omission_rate, n_rows,
       coalesce(o.omission_rate < 0.5 AND task NOT IN ('WATT', 'surveyMedley'), false) AS is_cut,
       CASE WHEN o.omission_rate > 0.5 OR is_cut AND p.truncation = 1 THEN 'unusable'
            WHEN is_cut THEN 'checked' ELSE 'skipped' END AS decision,
       CASE WHEN o.omission_rate > 0.5 THEN 0 WHEN is_cut THEN p.truncation END AS truncation,
       if(is_cut, p.n_kept, n_rows) AS n_kept, if(is_cut, p.n_trimmed, 0) AS n_trimmed
FROM omission_rate o JOIN planned_cuts p USING (worker_id, task)
