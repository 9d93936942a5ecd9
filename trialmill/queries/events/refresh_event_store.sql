-- uses: build_events
SELECT split_part(run_id, '/', -1) AS file_name,
       regexp_replace(file_name, '\.csv$', '') || '_events.tsv' AS output_name, run_id, task,
       count(*) AS n_events, min(onset) AS first_onset, max(onset) AS last_onset
FROM build_events GROUP BY run_id, task
QUALIFY run_id = max(run_id) OVER (PARTITION BY file_name)
