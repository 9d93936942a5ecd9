-- uses: log_rows
-- What each run's log and file name say about its task.
SELECT run_id, replace(list(exp_id ORDER BY row_idx DESC)[2], '__fmri', '') AS logged_id,
       regexp_extract(split_part(run_id, '/', -1), '(?s)^[^_]*_(.*)\.csv$', 1) AS file_label
FROM log_rows GROUP BY run_id
