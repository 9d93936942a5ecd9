-- uses: task_scans
SELECT path, label, fd_mean, high_motion, coalesce(min(good_on_final_check), 'none') AS verdict
FROM task_scans
LEFT JOIN (FROM scan_reviews WHERE good_on_final_check IN ('yes', 'no')) r
    ON r.task = label AND starts_with(path, 'sub-s' || subject || '/ses-' || session || '/')
GROUP BY ALL
