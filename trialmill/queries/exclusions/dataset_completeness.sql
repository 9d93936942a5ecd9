-- uses: retained_tasks
SELECT count(*) AS n_subjects, count(*) FILTER (n_tasks = 10) AS n_complete,
       count(*) FILTER (n_tasks BETWEEN 1 AND 9) AS n_partial,
       count(*) FILTER (n_tasks = 0) AS n_empty,
       n_subjects - n_empty AS n_not_empty, n_subjects - n_complete AS n_not_complete
FROM retained_tasks
