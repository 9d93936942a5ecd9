SELECT 's' || subject AS worker_id, if(task = 'WATT3', 'WATT', task) AS task,
       'MRIQC_fail' AS reason, count(*) AS n_entries
FROM scan_reviews r WHERE good_on_final_check = 'no' AND subject IS NOT NULL AND r.task IS NOT NULL
GROUP BY 1, 2
