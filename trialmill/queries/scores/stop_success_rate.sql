-- uses: stop_events
SELECT worker_id, task,
       CASE WHEN count(key_press) = count(*) AND list_sort(list(DISTINCT key_press)) = [-1, 71, 89]
            THEN count(*) FILTER (is_success) / nullif(count(*) FILTER (is_stop), 0)
            ELSE 0 END AS stop_success_rate,
       CASE WHEN stop_success_rate < 0.25 THEN 'less_than_25_percent_stop_sucess_rate'
            WHEN stop_success_rate > 0.75 THEN 'more_than_75_percent_stop_sucess_rate' END AS reason
FROM stop_events GROUP BY worker_id, task
