-- uses: event_file_lines
WITH counted AS (
    SELECT path, lines[1] AS header, list_max([len(line) FOR line IN lines]) = len(header) AS sound,
           list_position([lower(name) FOR name IN header], 'worker_id') AS owner,
           CASE WHEN sound THEN len(lines) - 1 END AS n_records,
           CASE WHEN sound THEN len([1 FOR line IN lines[2:] IF line[owner] NOT IN ('', 'n/a')])
           END AS n_owned
    FROM event_file_lines
)
SELECT path,
       CASE WHEN NOT ends_with(path, '_events.tsv') THEN 'other_file'
            WHEN NOT regexp_full_match(path, 'sub-s[^/]*/ses-[^/]*/func/[^/]*') THEN 'wrong_folder'
            WHEN NOT EXISTS (FROM task_catalog WHERE task <> 'rest'
                             AND contains(split_part(path, '/', -1), task)) THEN 'no_task'
            WHEN header IS NULL THEN 'empty' WHEN NOT sound THEN 'ragged'
            WHEN n_owned = 0 THEN 'no_rows' ELSE 'loaded' END AS status,
       n_records, n_owned
FROM counted
