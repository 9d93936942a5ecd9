-- uses: current_scans, scan_numbers
SELECT path, label, task, worker_id, fd_mean, dvars_std, gsr_y, dvars_vstd, fber, tsnr, snr,
       coalesce(fd_mean > 0.5, false) OR coalesce(dvars_std > 1.2, false) AS high_motion
FROM current_scans JOIN task_catalog ON contains(name, label)
LEFT JOIN (FROM scan_numbers PIVOT (max(value) FOR metric IN (
               'fd_mean', 'dvars_std', 'gsr_y', 'dvars_vstd', 'fber', 'tsnr', 'snr'))) USING (path)
