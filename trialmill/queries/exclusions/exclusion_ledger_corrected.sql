SELECT worker_id, task, reason, c.stage IS NOT NULL AS in_corrected,
       o.stage IS NOT NULL AS in_original
FROM {corrected_ledger} c FULL JOIN {exclusion_ledger} o USING (worker_id, task, reason)
