-- uses: mean_rt, cohort_events
WITH cells AS (
    SELECT worker_id, task, level || '_rt' AS metric, m.mean_rt AS value FROM mean_rt m
    UNION ALL
    SELECT worker_id, task, 'mean_SSD', avg(ss_delay)
    FROM cohort_events WHERE task = 'motorSelectiveStop' GROUP BY ALL
), grid AS (
    SELECT task, metric, avg(value) AS mean, stddev_pop(value) AS sd,
           unnest((SELECT list(DISTINCT worker_id) FROM cells)) AS worker_id
    FROM cells GROUP BY task, metric
), flags AS (
    SELECT worker_id, task, list(reason) AS reasons FROM manual_flags GROUP BY ALL
)
SELECT worker_id, task, metric, value,
       CASE WHEN 'missing_beh_data' IN reasons THEN 'missing'
            WHEN 'missing_more_than_half_the_tasks' IN reasons THEN 'most_tasks_missing'
            WHEN reasons IS NOT NULL THEN 'excluded'
            WHEN sd > 1e-13 AND abs(value - mean) > (3 + 1e-10) * sd THEN 'outlier'
            ELSE 'none' END AS status
FROM grid LEFT JOIN cells USING (worker_id, task, metric) LEFT JOIN flags USING (worker_id, task)
