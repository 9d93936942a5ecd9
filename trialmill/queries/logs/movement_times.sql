-- uses: log_rows, scan_starts
SELECT run_id, row_idx, time_elapsed - scan_start - block_duration AS trial_start,
       trial_start + rt AS movement_time, rt >= 0 AS responded
FROM log_rows JOIN scan_starts USING (run_id) WHERE rt IS NOT NULL
