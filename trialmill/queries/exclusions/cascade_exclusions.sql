-- uses: scan_review_sheet, behavior_tasks
WITH flags AS (
    SELECT worker_id, task, reason FROM manual_flags
    UNION SELECT worker_id, task, reason FROM scan_review_sheet
), counts AS (
    SELECT worker_id, count(DISTINCT task) AS n_flagged_tasks FROM flags GROUP BY worker_id
)
FROM flags JOIN counts USING (worker_id)
UNION
SELECT worker_id, unnest((FROM behavior_tasks)), 'missing_more_than_half_the_tasks', n_flagged_tasks
FROM counts WHERE n_flagged_tasks >= 5
