-- uses: staged_ledger
FROM (SELECT stage, worker_id, task, worker_id || '_' || task AS subject_task, reason
      FROM staged_ledger)
PIVOT (count(*)::INT FOR reason IN (
    'poor_performance_subjective_rating', 'greater_than_35_precent_om_noncrit_signal_motorstop',
    'greater_than_50_percent_nonresponse_rate', 'less_than_25_percent_stop_sucess_rate',
    'more_than_75_percent_stop_sucess_rate', 'missing_beh_data', 'truncated_more_than_half_data',
    'missing_more_than_half_the_tasks', 'MRIQC_fail' AS mriqc_fail))
