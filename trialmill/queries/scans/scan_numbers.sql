-- uses: current_scans
SELECT path, metric, TRY_CAST(json_extract_string(report, '$.' || metric) AS DOUBLE) AS value
FROM (SELECT *, unnest(['qi_1', 'cnr', 'efc', 'fber', 'summary_gm_mean', 'snr_total', 'gsr_y',
                        'dvars_vstd', 'dvars_std', 'fd_mean', 'tsnr', 'snr']) AS metric
      FROM current_scans)
WHERE json_type(report, '$.' || metric) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(value)
