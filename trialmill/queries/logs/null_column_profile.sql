-- uses: log_rows
WITH counts AS (
    SELECT run_id, count(*) AS n_rows, count(COLUMNS(* EXCLUDE (run_id, row_idx, worker_id)))
    FROM log_rows GROUP BY run_id
)
SELECT run_id, n_rows,
       coalesce(list(name ORDER BY name) FILTER (n = 0), []) AS null_columns,
       coalesce(list(name ORDER BY name) FILTER (n > 0), []) AS kept_columns
FROM counts UNPIVOT (n FOR name IN (COLUMNS(* EXCLUDE (run_id, n_rows))))
GROUP BY ALL
