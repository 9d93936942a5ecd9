-- uses: score_tasks, outlier_pool
SELECT worker_id, task, metric, value, (value - mean) / sd AS z
FROM score_tasks
JOIN (SELECT task, metric, avg(value) AS mean, stddev_pop(value) AS sd
      FROM outlier_pool GROUP BY ALL HAVING sd > 1e-13) USING (task, metric)
