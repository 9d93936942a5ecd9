-- uses: log_rows
SELECT run_id, 'clock_fault' AS finding, count(*) AS n_rows, min(row_idx) AS first_row_idx,
       run_id IN (SELECT run_id FROM run_repairs WHERE rebuild_clock) AS listed
FROM log_rows WHERE rt < -1 GROUP BY run_id
UNION ALL
SELECT run_id, 'swapped_keys', count(*) FILTER (key_press <> correct_response),
       min(row_idx) FILTER (key_press <> correct_response),
       run_id IN (SELECT run_id FROM run_repairs WHERE key_a IS NOT NULL AND key_b IS NOT NULL)
FROM log_rows WHERE key_press IN (71, 82) AND correct_response IN (71, 82) GROUP BY run_id
HAVING 2 * count(*) FILTER (key_press <> correct_response) > count(*)
