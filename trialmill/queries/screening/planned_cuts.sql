-- uses: response_patterns
WITH decided AS (
    SELECT *, substr(if(task = 'stopSignal', e, a), i + 1) AS tail,
           CASE WHEN i IS NULL THEN 'no_streak'
                WHEN 2 * len(replace(tail, 'r', '')) > len(tail) THEN 'cut_tail'
                WHEN len(tail) = len(e) THEN 'trim_head' ELSE 'unchanged' END AS decision
    FROM response_patterns
)
SELECT worker_id, task, streak_length, decision, i AS streak_start, len(a) AS n_rows,
       if(decision = 'trim_head', len(a) - len(ltrim(a, 'x')), 0) AS n_trimmed,
       if(decision = 'cut_tail', i, n_rows - n_trimmed) AS n_kept,
       if(decision = 'cut_tail', len(tail), n_trimmed) / n_rows AS truncation
FROM decided
