-- uses: log_rows, cleaned_rows, scan_trials
WITH numbered AS (
    SELECT run_id, row_idx, trial_id, block_duration,
           row_number() OVER (PARTITION BY run_id, trial_id ORDER BY row_idx) AS k
    FROM log_rows
), intervals AS (
    SELECT run_id, s.row_idx, c.block_duration / 1000 AS cti
    FROM (FROM numbered WHERE trial_id = 'stim') s
    JOIN (FROM numbered WHERE trial_id = 'cue') c USING (run_id, k)
), openers AS (
    SELECT run_id, row_idx, 1 AS opens FROM cleaned_rows
    WINDOW run AS (PARTITION BY run_id ORDER BY row_idx)
    QUALIFY lag(trial_id) OVER run = 'test_start_block' AND lag(time_elapsed) OVER run > 0
)
SELECT run_id, row_idx, onset, duration, response_time, worker_id, key_press, correct, cti,
       if(t.task_switch = '#1F45FC', 'blue', t.task_switch) AS task_switch,
       CASE WHEN t.task_switch = 'stay' THEN if(t.cue_switch = '#1F45FC', 'blue', t.cue_switch) END
           AS cue_switch,
       CASE WHEN t.task_switch = 'stay' THEN 'cue_' || coalesce(t.cue_switch, 'nan')
            ELSE 'task_' || coalesce(t.task_switch, 'nan') END AS switch_type,
       coalesce(opens, 0) AS first_trial_of_block,
       if(stim_color = '#1F45FC', 'blue', stim_color) AS stim_color
FROM scan_trials t LEFT JOIN intervals USING (run_id, row_idx)
LEFT JOIN openers USING (run_id, row_idx)
WHERE task = 'twoByTwo' AND trial_id IS DISTINCT FROM 'test_start_block'
