-- uses: event_file_lines
-- Each loaded record's cells by name: as text (s), as doubles (d) and as integers (i).
WITH cells AS (
    SELECT path, row_idx, lower(unnest(header)) AS name, unnest(record) AS cell
    FROM (SELECT path, lines[1] AS header, unnest(lines[2:]) AS record,
                 generate_subscripts(lines[2:], 1) - 1 AS row_idx
          FROM event_file_lines WHERE list_max([len(line) FOR line IN lines]) = len(lines[1]))
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                        AND isfinite(TRY_CAST(cell AS DOUBLE))
                   THEN TRY_CAST(cell AS DOUBLE) END AS number
    FROM cells WHERE cell NOT IN ('', 'n/a')
), records AS (
    SELECT path, row_idx, map_from_entries(list((name, cell))) AS s,
           map_from_entries(list((name, number))) AS d,
           map_from_entries(list((name, TRY_CAST(number AS INT))) FILTER (number % 1 = 0)) AS i
    FROM typed GROUP BY ALL
), matches AS (
    SELECT path, task FROM event_file_lines JOIN task_catalog
    ON task <> 'rest' AND regexp_full_match(
        path, 'sub-s[^/]*/ses-[^/]*/func/[^/]*' || task || '[^/]*_events\.tsv')
)
FROM records JOIN matches USING (path) WHERE s['worker_id'] IS NOT NULL
