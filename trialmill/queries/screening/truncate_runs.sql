-- uses: planned_cuts
SELECT * EXCLUDE (streak_length, n_trimmed) FROM planned_cuts
