-- uses: merged_events
SELECT run_id, task, source, count(*) AS n_events, count(*) FILTER (key_press = -1) AS n_omissions,
       avg(response_time) AS mean_rt
FROM merged_events GROUP BY ALL
