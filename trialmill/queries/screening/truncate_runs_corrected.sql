-- uses: corrected_planned_cuts
SELECT * EXCLUDE (streak_length, n_trimmed) FROM corrected_planned_cuts
