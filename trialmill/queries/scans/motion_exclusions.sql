-- uses: task_scans
SELECT path, label, worker_id, fd_mean, dvars_std, count(*) OVER (PARTITION BY label) AS n_in_label
FROM task_scans WHERE high_motion
