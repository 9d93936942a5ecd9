-- uses: pair_verdicts
SELECT task, count(*) FILTER (kept) AS n_kept, count(*) FILTER (NOT kept) AS n_dropped,
       avg(kept::DOUBLE) AS share_kept
FROM task_catalog LEFT JOIN pair_verdicts USING (task) WHERE task <> 'rest' GROUP BY task
