-- uses: response_patterns
WITH decided AS (
    SELECT *, substr(e, i + 1) AS tail,
           CASE WHEN i IS NULL THEN 'no_streak'
                WHEN 2 * len(replace(tail, 'r', '')) > len(tail) THEN 'cut_tail'
                WHEN i = 0 THEN 'trim_head' ELSE 'unchanged' END AS decision
    FROM response_patterns
)
SELECT worker_id, task, streak_length, decision, len(a) AS n_rows,
       if(decision = 'trim_head', strpos(dotted, 'r') - 1, 0) AS n_trimmed,
       if(decision = 'cut_tail',
          len(regexp_replace(dotted, repeat('x\.*', streak_length) || '.*', '')),
          n_rows - n_trimmed) AS n_kept,
       (len(e) - len(replace(substr(dotted, n_trimmed + 1, n_kept), '.', ''))) / greatest(len(e), 1)
           AS truncation
FROM decided
