-- The current version of each raw log.
SELECT path, content FROM raw_files
QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC) = 1
