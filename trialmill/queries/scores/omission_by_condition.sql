-- uses: due_events
SELECT worker_id,
       avg(omitted::DOUBLE) FILTER (trial_type = 'crit_go') AS crit_go_omission,
       avg(omitted::DOUBLE) FILTER (trial_type = 'noncrit_signal') AS noncrit_signal_omission,
       avg(omitted::DOUBLE) FILTER (trial_type = 'noncrit_nosignal') AS noncrit_nosignal_omission,
       CASE WHEN noncrit_signal_omission > 0.347
            THEN 'greater_than_35_precent_om_noncrit_signal_motorstop' END AS reason
FROM due_events WHERE task = 'motorSelectiveStop' GROUP BY worker_id
