-- uses: stop_events
WITH sorted AS (
    SELECT worker_id, task,
           list(response_time ORDER BY response_time NULLS LAST) FILTER (is_go) AS logged,
           list_sort([coalesce(rt, 2.25) FOR rt IN list(response_time) FILTER (is_go)]) AS replaced,
           count(*) FILTER (is_stop AND stopped) / nullif(count(stopped) FILTER (is_stop), 0) AS s,
           avg(ss_delay) FILTER (is_stop) AS delay
    FROM stop_events GROUP BY worker_id, task
), placed AS (
    SELECT *, (1 - s) * (len(logged) - 1) AS x, floor(x)::INT + 1 AS lo, ceil(x)::INT + 1 AS hi
    FROM sorted
)
SELECT worker_id, task, list_avg([logged[lo], logged[hi]]) - delay AS ssrt,
       list_avg([replaced[lo], replaced[hi]]) - delay AS ssrt_replaced
FROM placed
