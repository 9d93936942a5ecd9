-- uses: current_scans
WITH typed AS (
    SELECT *, count(*) OVER (PARTITION BY scan_type) AS n_of_type
    FROM (SELECT *, unnest(['T1w', 'T2w', 'bold']) AS scan_type FROM current_scans)
    WHERE contains(name, scan_type)
), numbers AS (
    SELECT scan_type, n_of_type, metric,
           TRY_CAST(json_extract_string(report, '/' || metric) AS DOUBLE) AS value
    FROM (SELECT *, unnest(json_keys(report)) AS metric FROM typed)
    WHERE json_type(report, '/' || metric) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(value)
), binned AS (
    SELECT *, min(value) OVER series AS lo, max(value) OVER series AS hi,
           if(lo = hi, 16, least(30, floor((30 * (value - lo)) / (hi - lo)) + 1)) AS bin
    FROM numbers WINDOW series AS (PARTITION BY scan_type, metric)
), described AS (
    SELECT scan_type, metric, count(*) AS n_values, n_of_type - count(*) AS n_missing,
           avg(value) AS mean_value, stddev_pop(value) AS sd_value, lo AS min_value,
           hi AS max_value, list(bin) AS bins
    FROM binned GROUP BY scan_type, metric, n_of_type, lo, hi
)
SELECT * EXCLUDE (bins), [len([b FOR b IN bins IF b = n]) FOR n IN range(1, 31)] AS bin_counts
FROM described
