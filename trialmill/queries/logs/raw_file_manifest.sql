-- uses: csv_tables
WITH names AS (
    SELECT path, count(DISTINCT received_at) AS n_versions,
           regexp_replace(split_part(path, '/', -1), '\.csv$', '') AS stem
    FROM raw_files GROUP BY path
)
SELECT path, n_versions, split_part(stem, '_', 1) AS worker_id,
       CASE WHEN contains(stem, '_') THEN substr(stem, strpos(stem, '_') + 1) END AS label,
       stem || '_cleaned.csv' AS cleaned_name, stem || '_events.tsv' AS events_name, status,
       CASE WHEN status = 'ok' THEN len(records) END AS n_records,
       CASE WHEN status = 'ok' THEN [
           name FOR name IN ['block_duration', 'exp_id', 'key_press', 'rt', 'stim_duration',
                             'time_elapsed', 'trial_id']
           IF NOT list_contains([lower(given) FOR given IN header], name)] END AS missing_columns
FROM names JOIN csv_tables USING (path)
