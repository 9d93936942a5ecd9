SELECT list(task ORDER BY task) AS tasks FROM task_catalog WHERE task <> 'rest'
