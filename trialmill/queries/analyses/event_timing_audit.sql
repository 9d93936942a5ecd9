WITH events AS (SELECT DISTINCT run_id, row_idx, onset, duration FROM task_events), timed AS (
    SELECT *, lag(onset) OVER (PARTITION BY run_id ORDER BY row_idx) AS onset_before,
           max(onset + duration) OVER (PARTITION BY run_id ORDER BY row_idx
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS end_before
    FROM events WHERE onset IS NOT NULL AND duration IS NOT NULL
)
SELECT run_id, count(*) AS n_events, count(*) - count(t.onset) AS n_untimed,
       count(*) FILTER (t.onset < 0) AS n_negative_onset,
       count(*) FILTER (t.duration < 0) AS n_negative_duration,
       count(*) FILTER (t.onset < onset_before) AS n_out_of_order,
       count(*) FILTER (end_before - t.onset > 0.0005) AS n_overlapping,
       max(t.onset + t.duration) AS last_end
FROM events LEFT JOIN timed t USING (run_id, row_idx) GROUP BY run_id
