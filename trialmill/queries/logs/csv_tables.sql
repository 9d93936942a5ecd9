-- uses: csv_files
-- Every other stretch between quotes lies outside them. Its separators become control characters.
WITH marked AS (
    SELECT path, len(pieces) % 2 = 0 AS open_quote, array_to_string([
        CASE WHEN i % 2 = 0 THEN piece
             WHEN piece = '' AND i > 1 AND i < len(pieces) THEN '"'
             WHEN i < len(pieces)
                 THEN replace(regexp_replace(piece, '\r?\n', chr(30), 'g'), ',', chr(31)) || chr(29)
             ELSE replace(regexp_replace(piece, '\r?\n|\r$', chr(30), 'g'), ',', chr(31)) END
        FOR piece, i IN pieces], '') AS text
    FROM (SELECT path, string_split(regexp_replace(content, '^\x{FEFF}', ''), '"') AS pieces
          FROM csv_files)
), parted AS (
    SELECT path, open_quote,
           [string_split(replace(line, chr(29), ''), chr(31))
            FOR line IN string_split(text, chr(30)) IF line <> ''] AS lines
    FROM marked
)
SELECT path, lines[1] AS header, lines[2:] AS records,
       CASE WHEN open_quote THEN 'open_quote'
            WHEN lines[1] IS NULL THEN 'empty'
            WHEN list_max([len(line) FOR line IN lines]) > len(lines[1]) THEN 'ragged'
            ELSE 'ok' END AS status
FROM parted
