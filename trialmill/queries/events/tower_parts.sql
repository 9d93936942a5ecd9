-- uses: cleaned_rows, tower_features
-- Tower events with a pause after every feedback, marking the one that the release lacks.
WITH screens AS (
    SELECT run_id, row_idx, worker_id, key_press, f.trial_id, f.exp_stage, f.problem_id,
           replace(f.condition, 'intermeidate', 'intermediate') AS condition,
           time_elapsed - block_duration AS start, block_duration, stim_duration, rt,
           nullif(rt, -1) / 1000 AS response_time,
           coalesce(f.trial_id = 'to_hand' AND num_moves_made = 1, false) AS first_move,
           coalesce(f.exp_stage IN ('practice', 'test'), false) AS staged
    FROM cleaned_rows JOIN tower_features f USING (run_id, row_idx)
)
SELECT *, 0 AS part, start / 1000 AS onset,
       trial_id IS DISTINCT FROM 'feedback' AND (first_move OR staged) AS lasts_rt,
       CASE WHEN trial_id = 'feedback' THEN stim_duration WHEN lasts_rt THEN rt ELSE 0 END / 1000
           AS duration,
       false AS first_pause
FROM screens
UNION ALL
SELECT * REPLACE ('ITI' AS trial_id), 1, (start + 1000) / 1000, false,
       (block_duration - stim_duration) / 1000, row_idx = min(row_idx) OVER (PARTITION BY run_id)
FROM screens WHERE screens.trial_id = 'feedback'
