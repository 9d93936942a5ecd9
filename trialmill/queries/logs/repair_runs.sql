-- uses: repaired_rows
SELECT run_id, row_idx, time_elapsed, rt, key_press, correct FROM repaired_rows
