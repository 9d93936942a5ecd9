-- uses: task_scans
SELECT label AS task, count(path) AS n_scans, count(*) FILTER (high_motion) AS n_motion_excluded,
       avg(dvars_vstd) AS dvars_vstd_mean, avg(fber) AS fber_mean, avg(fd_mean) AS fd_mean_mean,
       avg(gsr_y) AS gsr_y_mean, avg(snr) AS snr_mean, avg(tsnr) AS tsnr_mean
FROM task_catalog LEFT JOIN task_scans USING (label) GROUP BY label
