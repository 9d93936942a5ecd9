-- uses: exclusion_ledger, motion_exclusions
WITH mentions AS (
    SELECT worker_id, task, 1 AS source FROM exclusion_ledger
    UNION SELECT worker_id, task, 2 FROM motion_exclusions JOIN task_catalog USING (label)
    UNION SELECT cell, task, 3 FROM {scan_model_exclusions} WHERE column_name = 'worker_id'
)
SELECT worker_id, task, bool_or(source = 1) AS in_ledger, bool_or(source = 2) AS high_motion,
       bool_or(source = 3) AS model_excluded, count(*)::INT AS n_sources
FROM mentions WHERE worker_id IS NOT NULL GROUP BY ALL
