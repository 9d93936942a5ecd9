-- uses: score_tasks
WITH wide AS (
    FROM (SELECT worker_id, task || ' ' || metric AS heading, value FROM score_tasks)
    PIVOT (max(value) FOR heading IN (
        'ANT spatial_congruent_acc' AS ant_spatial_congruent_acc,
        'ANT double_congruent_acc' AS ant_double_congruent_acc,
        'ANT spatial_incongruent_acc' AS ant_spatial_incongruent_acc,
        'ANT double_incongruent_acc' AS ant_double_incongruent_acc,
        'ANT omission_rate' AS ant_omission_rate,
        'discountFix omission_rate' AS discountfix_omission_rate,
        'discountFix largerlaterpercentage' AS discountfix_largerlaterpercentage,
        'DPX AX_acc' AS dpx_ax_acc,
        'DPX AY_acc' AS dpx_ay_acc,
        'DPX BX_acc' AS dpx_bx_acc,
        'DPX BY_acc' AS dpx_by_acc,
        'DPX omission_rate' AS dpx_omission_rate,
        'motorSelectiveStop noncrit_signal_acc' AS motorselectivestop_noncrit_signal_acc,
        'motorSelectiveStop noncrit_nosignal_acc' AS motorselectivestop_noncrit_nosignal_acc,
        'motorSelectiveStop crit_stop_failure_acc' AS motorselectivestop_crit_stop_failure_acc,
        'motorSelectiveStop crit_go_acc' AS motorselectivestop_crit_go_acc,
        'motorSelectiveStop omission_rate' AS motorselectivestop_omission_rate,
        'motorSelectiveStop max_SSD_count' AS motorselectivestop_max_ssd_count,
        'motorSelectiveStop min_SSD_count' AS motorselectivestop_min_ssd_count,
        'motorSelectiveStop mean_SSD' AS motorselectivestop_mean_ssd,
        'motorSelectiveStop SSRT' AS motorselectivestop_ssrt,
        'motorSelectiveStop stop_success_rate' AS motorselectivestop_stop_success_rate,
        'motorSelectiveStop crit_go_omission' AS motorselectivestop_crit_go_omission,
        'motorSelectiveStop noncrit_signal_omission' AS motorselectivestop_noncrit_signal_omission,
        'motorSelectiveStop noncrit_nosignal_omission'
            AS motorselectivestop_noncrit_nosignal_omission,
        'stopSignal go_acc' AS stopsignal_go_acc,
        'stopSignal stop_failure_acc' AS stopsignal_stop_failure_acc,
        'stopSignal omission_rate' AS stopsignal_omission_rate,
        'stopSignal max_SSD_count' AS stopsignal_max_ssd_count,
        'stopSignal min_SSD_count' AS stopsignal_min_ssd_count,
        'stopSignal mean_SSD' AS stopsignal_mean_ssd,
        'stopSignal SSRT' AS stopsignal_ssrt,
        'stopSignal stop_success_rate' AS stopsignal_stop_success_rate,
        'twoByTwo cue_stay_acc' AS twobytwo_cue_stay_acc,
        'twoByTwo cue_switch_acc' AS twobytwo_cue_switch_acc,
        'twoByTwo task_switch_acc' AS twobytwo_task_switch_acc,
        'twoByTwo omission_rate' AS twobytwo_omission_rate,
        'stroop congruent_acc' AS stroop_congruent_acc,
        'stroop incongruent_acc' AS stroop_incongruent_acc,
        'stroop omission_rate' AS stroop_omission_rate,
        'WATT omission_rate' AS watt_omission_rate,
        'WATT extraMoves' AS watt_extramoves,
        'CCTHot omission_rate' AS ccthot_omission_rate,
        'CCTHot proportionRewardedTrials' AS ccthot_proportionrewardedtrials,
        'surveyMedley omission_rate' AS surveymedley_omission_rate,
        'surveyMedley 1_option_rate' AS surveymedley_1_option_rate,
        'surveyMedley 2_option_rate' AS surveymedley_2_option_rate,
        'surveyMedley 3_option_rate' AS surveymedley_3_option_rate,
        'surveyMedley 4_option_rate' AS surveymedley_4_option_rate,
        'surveyMedley 5_option_rate' AS surveymedley_5_option_rate))
)
SELECT 0::BIGINT AS row_order, 'overall_mean' AS row_label, avg(COLUMNS(* EXCLUDE (worker_id)))
FROM wide
UNION ALL SELECT 1, 'overall_std', stddev_samp(COLUMNS(* EXCLUDE (worker_id))) FROM wide
UNION ALL SELECT row_number() OVER (ORDER BY worker_id) + 1, * FROM wide
