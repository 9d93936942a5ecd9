-- uses: score_tasks
SELECT task, metric, value FROM score_tasks
UNION ALL SELECT task, metric, avg(value) FROM score_tasks GROUP BY ALL
UNION ALL SELECT task, metric, stddev_samp(value) FROM score_tasks GROUP BY ALL
