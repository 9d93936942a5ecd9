-- uses: task_scans, due_events
SELECT task, count(*) AS n_subjects, avg(motion) AS mean_motion, avg(missed) AS mean_missed,
       CASE WHEN least(stddev_pop(motion), stddev_pop(missed)) > 1e-13 THEN corr(motion, missed) END
           AS correlation
FROM (SELECT worker_id, task, avg(fd_mean) AS motion FROM task_scans GROUP BY ALL)
JOIN (SELECT worker_id, task, avg(omitted::DOUBLE) AS missed FROM due_events GROUP BY ALL)
    USING (worker_id, task)
WHERE motion IS NOT NULL GROUP BY task
