-- uses: current_scans, scan_numbers
SELECT path, label, metric, value
FROM current_scans JOIN scan_numbers USING (path)
JOIN (SELECT label FROM task_catalog UNION VALUES ('T1w'), ('task')) ON contains(name, label)
WHERE if(label = 'T1w',
         metric IN ('qi_1', 'cnr', 'efc', 'fber', 'summary_gm_mean', 'snr_total'),
         metric IN ('gsr_y', 'dvars_vstd', 'fd_mean', 'fber', 'tsnr', 'snr'))
