-- uses: retained_cohort
SELECT run_id, row_idx, worker_id, task, onset, duration, response_time, trial_type, key_press
FROM retained_cohort
