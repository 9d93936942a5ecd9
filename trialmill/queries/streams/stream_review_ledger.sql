-- uses: cascade_exclusions
SELECT worker_id, task, list(reason ORDER BY reason) AS reasons FROM cascade_exclusions GROUP BY ALL
