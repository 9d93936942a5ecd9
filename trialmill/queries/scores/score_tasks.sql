-- uses: omission_rate, condition_accuracy, ssd_stats, scored_ssrt, stop_success_rate
-- uses: omission_by_condition, later_choice_rate, card_choice_score, extra_moves
-- uses: response_distribution
SELECT worker_id, task, 'omission_rate' AS metric, o.omission_rate AS value FROM omission_rate o
UNION ALL SELECT worker_id, task, level || '_acc', accuracy FROM condition_accuracy
UNION ALL SELECT worker_id, task, 'max_SSD_count', max_ssd_count FROM ssd_stats
UNION ALL SELECT worker_id, task, 'min_SSD_count', min_ssd_count FROM ssd_stats
UNION ALL SELECT worker_id, task, 'mean_SSD', mean_ssd FROM ssd_stats
UNION ALL SELECT worker_id, task, 'SSRT', value FROM scored_ssrt
UNION ALL SELECT worker_id, task, 'stop_success_rate', s.stop_success_rate FROM stop_success_rate s
UNION ALL SELECT worker_id, 'motorSelectiveStop', metric, value
          FROM omission_by_condition
          UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS('_omission$')))
UNION ALL SELECT worker_id, 'discountFix', 'largerlaterpercentage', l.later_choice_rate
          FROM later_choice_rate l
UNION ALL SELECT worker_id, 'CCTHot', 'proportionRewardedTrials', score FROM card_choice_score
UNION ALL SELECT worker_id, 'WATT', 'extraMoves', reversed_score FROM extra_moves
UNION ALL SELECT worker_id, 'surveyMedley', metric[8] || '_option_rate', value
          FROM response_distribution UNPIVOT (value FOR metric IN (COLUMNS('^option_')))
