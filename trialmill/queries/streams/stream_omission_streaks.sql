-- uses: due_events
SELECT run_id, min(row_idx) AS first_row_idx, max(row_idx) AS last_row_idx, count(*) AS n_omissions
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY row_idx)
                - row_number() OVER (PARTITION BY run_id, omitted ORDER BY row_idx) AS island
      FROM due_events WHERE due)
WHERE omitted GROUP BY run_id, island HAVING n_omissions >= 3
