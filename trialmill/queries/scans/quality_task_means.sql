-- uses: scan_quality_job
SELECT * EXCLUDE (n_scans, n_motion_excluded) FROM scan_quality_job
