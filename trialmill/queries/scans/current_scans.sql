SELECT path, split_part(path, '/', -1) AS name,
       CASE WHEN starts_with(path, 'sub-') THEN split_part(path, '/', 1)[5:] END AS worker_id,
       CASE WHEN json_valid(content) THEN content END AS report
FROM scan_reports QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC) = 1
