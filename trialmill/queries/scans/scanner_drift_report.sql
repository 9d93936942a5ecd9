-- uses: scan_quality_metrics
WITH dated AS (
    FROM scan_quality_metrics
    JOIN (SELECT path, DATE '1970-01-01' + floor(epoch(min(received_at)) / 86400)::INT AS scan_day
          FROM scan_reports GROUP BY path) USING (path)
), days AS (
    SELECT label, metric, scan_day, count(*) AS n_scans, median(value) AS median_value,
           list(value) AS own
    FROM dated GROUP BY ALL
), baselines AS (
    SELECT d.label, d.metric, d.scan_day, count(value) AS n_baseline, median(value) AS baseline_median,
           1.4826 * mad(value) AS baseline_spread
    FROM days d LEFT JOIN dated e
    ON d.label = e.label AND d.metric = e.metric AND d.scan_day - e.scan_day BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT * EXCLUDE (own),
       if(baseline_spread > 0,
          len([x FOR x IN own IF abs(x - baseline_median) > 3 * baseline_spread]), NULL) AS n_outliers,
       if(baseline_spread > 0,
          abs(median_value - baseline_median)
              > 3 * (1.2533 * baseline_spread * sqrt(1 / n_scans + 1 / n_baseline)), NULL) AS drifted
FROM days JOIN baselines USING (label, metric, scan_day)
