-- uses: score_tasks, mean_rt
SELECT sheet, task, metric, count(value) AS n_subjects, avg(value) AS overall_mean,
       stddev_samp(value) AS overall_std
FROM (SELECT 'accuracy' AS sheet, task, metric, value FROM score_tasks
      UNION ALL SELECT 'rt', task, level || '_rt', m.mean_rt FROM mean_rt m)
GROUP BY ALL
