-- uses: scan_quality_metrics
SELECT label, metric, count(*) AS n_scans, avg(value) AS mean_value, stddev_pop(value) AS sd_value,
       min(value) AS min_value, max(value) AS max_value
FROM scan_quality_metrics GROUP BY ALL
