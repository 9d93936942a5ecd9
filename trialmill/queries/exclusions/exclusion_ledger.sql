-- uses: flag_missing, triage_outliers, truncated_events, truncation_exemptions
-- uses: scan_review_sheet, behavior_tasks
WITH ruled AS (
    SELECT worker_id, task, reason FROM manual_flags
    UNION SELECT worker_id, task, reason FROM flag_missing
    UNION SELECT worker_id, task, reason
          FROM {stop_success_rate over cohort_events = truncated_events} WHERE reason IS NOT NULL
    UNION SELECT worker_id, 'motorSelectiveStop', reason
          FROM {omission_by_condition over cohort_events = truncated_events}
          WHERE reason IS NOT NULL
    UNION SELECT worker_id, task, 'greater_than_50_percent_nonresponse_rate'
          FROM triage_outliers WHERE decision = 'unusable'
    UNION SELECT worker_id, task, 'truncated_more_than_half_data'
          FROM triage_outliers ANTI JOIN truncation_exemptions USING (task)
          WHERE truncation > 0.5 AND truncation < 1
), behavior AS (
    FROM ruled
    UNION SELECT worker_id, unnest((FROM behavior_tasks)), 'missing_more_than_half_the_tasks'
          FROM ruled GROUP BY worker_id HAVING count(DISTINCT task) >= 5
), reviewed AS (
    FROM behavior UNION SELECT worker_id, task, reason FROM scan_review_sheet
), cascaded AS (
    FROM reviewed
    UNION SELECT worker_id, unnest((FROM behavior_tasks)), 'missing_more_than_half_the_tasks'
          FROM reviewed GROUP BY worker_id HAVING count(DISTINCT task) >= 5
)
SELECT *, 'behavior' AS stage FROM behavior
UNION ALL SELECT *, 'scan_review' FROM (FROM cascaded EXCEPT FROM behavior)
