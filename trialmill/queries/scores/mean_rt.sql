-- uses: level_events
SELECT worker_id, task, level,
       count(response_time) FILTER (task <> 'WATT' OR planning = 1) AS n_responses,
       avg(response_time) FILTER (task <> 'WATT' OR planning = 1) AS mean_rt
FROM level_events GROUP BY ALL
