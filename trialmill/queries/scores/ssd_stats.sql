-- uses: stop_events
SELECT worker_id, task, count(*) FILTER (is_stop) AS n_stop_trials,
       count(*) FILTER (is_stop AND ss_delay = 1) AS max_ssd_count,
       count(*) FILTER (is_stop AND ss_delay = 0) AS min_ssd_count,
       CASE WHEN count(ss_delay) FILTER (is_stop) = n_stop_trials
            THEN avg(ss_delay) FILTER (is_stop) END AS mean_ssd
FROM stop_events GROUP BY worker_id, task
