-- uses: delivered_records, cohort_events
WITH kinds AS (
    SELECT list((column_name, column_type) ORDER BY column_name) AS kinds FROM (DESCRIBE task_events)
    WHERE column_name NOT IN ('run_id', 'row_idx', 'task', 'recorded_at', 'received_at')
), new_events AS (
    SELECT DISTINCT ON (path, row_idx) path AS run_id, row_idx, s, d, i FROM delivered_records
), old_events AS (
    SELECT run_id, row_idx, map_from_entries(list((name, cell)) FILTER (cell NOT IN ('', 'n/a'))) AS o
    FROM (UNPIVOT (SELECT run_id, row_idx, COLUMNS(* EXCLUDE (run_id, row_idx))::VARCHAR
                   FROM cohort_events SEMI JOIN new_events USING (run_id))
          ON COLUMNS(* EXCLUDE (run_id, row_idx)) INTO NAME name VALUE cell)
    GROUP BY ALL
), compared AS (
    SELECT run_id, row_idx, o, s, d, [k[1] FOR k IN kinds IF CASE k[2]
        WHEN 'DOUBLE' THEN coalesce(abs(o[k[1]]::DOUBLE - d[k[1]]) > 0.000001,
                                    (o[k[1]] IS NULL) <> (d[k[1]] IS NULL))
        WHEN 'INTEGER' THEN o[k[1]]::INT IS DISTINCT FROM i[k[1]]
        WHEN 'BIGINT' THEN o[k[1]]::BIGINT
            IS DISTINCT FROM if(d[k[1]] % 1 = 0, TRY_CAST(d[k[1]] AS BIGINT), NULL)
        WHEN 'BOOLEAN' THEN o[k[1]]
            IS DISTINCT FROM if(lower(s[k[1]]) IN ('true', 'false'), lower(s[k[1]]), NULL)
        ELSE o[k[1]] IS DISTINCT FROM s[k[1]] END] AS differing
    FROM (SELECT *, (FROM kinds) AS kinds FROM old_events FULL JOIN new_events USING (run_id, row_idx))
)
SELECT run_id, row_idx,
       CASE WHEN run_id NOT IN (SELECT run_id FROM old_events) THEN 'new_run'
            WHEN o IS NULL THEN 'added' WHEN s IS NULL THEN 'removed' ELSE 'changed' END AS change,
       if(o IS NULL OR s IS NULL, [], differing) AS changed_columns,
       o['onset']::DOUBLE AS onset_before, d['onset'] AS onset_after
FROM compared WHERE o IS NULL OR s IS NULL OR differing <> []
