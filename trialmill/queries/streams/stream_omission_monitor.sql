-- uses: cohort_events
SELECT make_timestamp(epoch_us(recorded_at))::DATE AS recording_day, task, count(*) AS n_events,
       count(*) FILTER (key_press = -1) AS n_omissions, n_omissions / n_events AS omission_share,
       avg(response_time) AS mean_rt
FROM cohort_events GROUP BY 1, 2
