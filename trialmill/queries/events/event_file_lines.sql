SELECT path, [string_split(line, chr(9))
              FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''),
                                                '\r?\n|\r$')
              IF line <> ''] AS lines
FROM event_files QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC) = 1
