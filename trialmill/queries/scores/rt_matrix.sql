-- uses: mean_rt, cohort_events
WITH cells AS (
    SELECT worker_id, task || ' ' || level AS heading, m.mean_rt AS value FROM mean_rt m
    UNION ALL
    SELECT worker_id, 'delay', avg(ss_delay)
    FROM cohort_events WHERE task = 'motorSelectiveStop' GROUP BY worker_id
), wide AS (
    FROM cells PIVOT (max(value) FOR heading IN (
        'ANT spatial_congruent' AS ant_spatial_congruent_rt,
        'ANT double_congruent' AS ant_double_congruent_rt,
        'ANT spatial_incongruent' AS ant_spatial_incongruent_rt,
        'ANT double_incongruent' AS ant_double_incongruent_rt,
        'discountFix smaller_sooner' AS discountfix_smaller_sooner_rt,
        'discountFix larger_later' AS discountfix_larger_later_rt,
        'DPX AX' AS dpx_ax_rt, 'DPX AY' AS dpx_ay_rt, 'DPX BX' AS dpx_bx_rt, 'DPX BY' AS dpx_by_rt,
        'motorSelectiveStop noncrit_signal' AS motorselectivestop_noncrit_signal_rt,
        'motorSelectiveStop noncrit_nosignal' AS motorselectivestop_noncrit_nosignal_rt,
        'motorSelectiveStop crit_stop_failure' AS motorselectivestop_crit_stop_failure_rt,
        'motorSelectiveStop crit_go' AS motorselectivestop_crit_go_rt,
        'stopSignal go' AS stopsignal_go_rt,
        'stopSignal stop_failure' AS stopsignal_stop_failure_rt,
        'twoByTwo cue_stay' AS twobytwo_cue_stay_rt,
        'twoByTwo cue_switch' AS twobytwo_cue_switch_rt,
        'twoByTwo task_switch' AS twobytwo_task_switch_rt,
        'stroop congruent' AS stroop_congruent_rt,
        'stroop incongruent' AS stroop_incongruent_rt,
        'WATT PA_with_intermediate' AS watt_pa_with_rt,
        'WATT PA_without_intermediate' AS watt_pa_without_rt,
        'delay' AS motorselectivestop_mean_ssd))
)
SELECT 0::BIGINT AS row_order, 'overall_mean' AS row_label, avg(COLUMNS(* EXCLUDE (worker_id)))
FROM wide
UNION ALL SELECT 1, 'overall_std', stddev_samp(COLUMNS(* EXCLUDE (worker_id))) FROM wide
UNION ALL SELECT row_number() OVER (ORDER BY worker_id) + 1, * FROM wide
