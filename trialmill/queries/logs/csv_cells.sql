-- uses: csv_tables
SELECT path, row_idx, unnest(header) AS column_name, unnest(record) AS cell
FROM (SELECT path, header, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS row_idx
      FROM csv_tables WHERE status = 'ok')
