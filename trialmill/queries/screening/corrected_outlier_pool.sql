-- uses: score_tasks
SELECT task, metric, value FROM score_tasks
