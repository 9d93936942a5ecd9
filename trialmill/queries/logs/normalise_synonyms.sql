-- uses: log_rows
WITH looked_up AS (
    SELECT *, [MAP {'instructions': 'instruction', 'correct': '1', 'incorrect': '0'}[cell]
               FOR cell IN [trial_id, text, response]] AS standard
    FROM log_rows
)
SELECT run_id, row_idx, coalesce(standard[1], trial_id) AS trial_id,
       coalesce(standard[2], text) AS text, coalesce(standard[3], response) AS response,
       list_count(standard)::INT AS n_changed
FROM looked_up
