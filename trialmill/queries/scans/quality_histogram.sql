-- uses: scan_quality_metrics, quality_stats
WITH ranges AS (
    SELECT label, metric, min_value - if(min_value = max_value, 0.5, 0) AS lo,
           max_value + if(min_value = max_value, 0.5, 0) AS hi
    FROM quality_stats
), binned AS (
    SELECT label, metric, path, least(30, floor((30 * (value - lo)) / (hi - lo)) + 1)::INT AS bin
    FROM scan_quality_metrics JOIN ranges USING (label, metric)
)
SELECT label, metric, bin, lo + (bin - 1) * (hi - lo) / 30 AS bin_low,
       if(bin = 30, hi, lo + bin * (hi - lo) / 30) AS bin_high, count(path) AS n_scans
FROM (SELECT *, unnest(range(1, 31))::INT AS bin FROM ranges)
LEFT JOIN binned USING (label, metric, bin)
GROUP BY ALL
