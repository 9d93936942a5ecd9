-- uses: task_scans
SELECT label, count(*) AS n_scans, count(*) FILTER (high_motion) AS n_motion_excluded,
       avg(fd_mean) AS mean_fd, max(fd_mean) AS max_fd
FROM task_scans GROUP BY label
