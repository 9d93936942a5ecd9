-- uses: truncated_events, exclusion_ledger
FROM truncated_events ANTI JOIN exclusion_ledger USING (worker_id, task)
