-- uses: quality_stats
SELECT metric, count(*) AS n_tasks, avg(q.mean_value) AS mean_value,
       stddev_pop(q.mean_value) AS sd_value, min(q.mean_value) AS min_value,
       max(q.mean_value) AS max_value
FROM quality_stats q SEMI JOIN task_catalog USING (label) GROUP BY metric
