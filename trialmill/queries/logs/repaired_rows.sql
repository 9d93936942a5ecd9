-- uses: log_rows, scan_starts
WITH aligned AS (
    SELECT * REPLACE (
               time_elapsed - scan_start - coalesce(offset_ms, 0) AS time_elapsed,
               CASE WHEN key_a IS NULL OR key_b IS NULL THEN key_press
                    WHEN key_press = key_a THEN key_b
                    WHEN key_press = key_b THEN key_a ELSE key_press END AS key_press),
           coalesce(rebuild_clock AND bool_or(rt < -1) OVER (PARTITION BY run_id ORDER BY row_idx),
                    false) AS rebuilt
    FROM log_rows JOIN scan_starts USING (run_id)
    LEFT JOIN (SELECT DISTINCT * FROM run_repairs) USING (run_id)
), anchors AS (
    SELECT run_id, last(time_elapsed ORDER BY row_idx) AS anchor
    FROM aligned WHERE NOT rebuilt GROUP BY run_id
)
SELECT * REPLACE (
    CASE WHEN NOT rebuilt THEN time_elapsed
         WHEN NOT bool_or(block_duration IS NULL) OVER since
             THEN anchor + sum(block_duration) OVER since END AS time_elapsed,
    CASE WHEN key_a IS NOT NULL AND key_b IS NOT NULL
             THEN coalesce(key_press = correct_response, false)::DOUBLE
         WHEN lower(correct) = 'true' THEN 1
         WHEN lower(correct) = 'false' THEN 0
         WHEN regexp_full_match(correct, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})?')
             THEN TRY_CAST(correct AS DOUBLE) END AS correct)
FROM aligned LEFT JOIN anchors USING (run_id)
WINDOW since AS (PARTITION BY run_id, rebuilt ORDER BY row_idx)
