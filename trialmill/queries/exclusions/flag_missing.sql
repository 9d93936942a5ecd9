-- uses: expected_pairs, final_scores
SELECT worker_id, task, 'missing_beh_data' AS reason, count(metric) = 0 AS task_absent,
       coalesce(list(metric ORDER BY metric)
                FILTER (value IS NULL AND metric <> 'omission_rate'), []) AS null_metrics
FROM expected_pairs LEFT JOIN final_scores USING (worker_id, task)
GROUP BY worker_id, task HAVING task_absent OR len(null_metrics) > 0
