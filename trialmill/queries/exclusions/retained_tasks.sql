-- uses: pair_verdicts
SELECT worker_id, coalesce(list(task ORDER BY task) FILTER (kept), []) AS tasks,
       len(tasks)::INT AS n_tasks,
       CASE WHEN bool_and(kept) THEN 'complete' WHEN bool_or(kept) THEN 'partial' ELSE 'empty' END
           AS completeness
FROM pair_verdicts GROUP BY worker_id
