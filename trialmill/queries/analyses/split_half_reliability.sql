-- uses: cohort_events
WITH halves AS (
    SELECT task, avg(response_time) FILTER (k % 2 = 1) AS odd,
           avg(response_time) FILTER (k % 2 = 0) AS even
    FROM (SELECT *, row_number() OVER (PARTITION BY worker_id, task ORDER BY run_id, row_idx) AS k
          FROM cohort_events WHERE response_time IS NOT NULL)
    GROUP BY worker_id, task HAVING count(*) >= 2
)
SELECT task, count(*) AS n_subjects,
       CASE WHEN n_subjects >= 3 AND least(stddev_pop(odd), stddev_pop(even)) > 1e-13
            THEN corr(odd, even) END AS half_correlation,
       CASE WHEN half_correlation > 0 THEN 2 * half_correlation / (1 + half_correlation) END
           AS reliability
FROM halves GROUP BY task
