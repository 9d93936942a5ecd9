-- uses: expected_pairs, final_scores, exclusion_ledger
WITH metrics AS (
    SELECT task, metric, avg(value) AS mean, stddev_pop(value) AS sd FROM final_scores GROUP BY ALL
), flags AS (
    SELECT worker_id, task, list(reason) AS reasons
    FROM exclusion_ledger WHERE stage = 'behavior' GROUP BY ALL
)
SELECT worker_id, task, metric, value,
       CASE WHEN 'missing_beh_data' IN reasons THEN 'missing'
            WHEN 'missing_more_than_half_the_tasks' IN reasons THEN 'most_tasks_missing'
            WHEN reasons IS NOT NULL THEN 'excluded'
            WHEN sd > 1e-13 AND abs(value - mean) > (3 + 1e-10) * sd THEN 'outlier'
            ELSE 'none' END AS status
FROM expected_pairs JOIN metrics USING (task) LEFT JOIN final_scores USING (worker_id, task, metric)
LEFT JOIN flags USING (worker_id, task)
