-- uses: log_rows, logged_ids
WITH facts AS (
    SELECT run_id, count(*) AS n_rows, first(rt ORDER BY row_idx) AS first_rt,
           count(*) FILTER (trial_id = 'fmri_trigger_wait') AS n_triggers,
           count(*) FILTER (trial_id = 'cue') AS n_cues,
           count(*) FILTER (trial_id = 'stim') AS n_stims
    FROM log_rows GROUP BY run_id
), ids AS (
    SELECT run_id, coalesce(logged_id, exp_id) AS exp_id
    FROM logged_ids LEFT JOIN task_catalog ON label = file_label
)
SELECT run_id, exp_id, task,
       CASE WHEN task IS NULL THEN 'unknown_task'
            WHEN task = 'rest' THEN 'rest'
            WHEN n_triggers = 0 THEN 'no_trigger'
            WHEN first_rt < -1 AND run_id IN (SELECT run_id FROM run_repairs WHERE rebuild_clock)
                THEN 'bad_clock'
            WHEN NOT contains(run_id, label) THEN 'name_mismatch'
            WHEN task = 'twoByTwo' AND n_cues <> n_stims THEN 'unpaired_cues'
            ELSE 'ok' END AS status,
       n_rows
FROM facts JOIN ids USING (run_id) LEFT JOIN task_catalog USING (exp_id)
