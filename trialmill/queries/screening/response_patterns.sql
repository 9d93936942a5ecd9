-- uses: due_events, streak_lengths
-- Each pair's rows as text, x for an omission: all of them (a), those with a response due (e),
-- and all with a dot where none is due (dotted).
SELECT *, nullif(strpos(e, repeat('x', streak_length)), 0) - 1 AS i
FROM (SELECT worker_id, task,
             string_agg(if(omitted, 'x', 'r'), '' ORDER BY run_id, row_idx) AS a,
             string_agg(if(due, if(omitted, 'x', 'r'), '.'), '' ORDER BY run_id, row_idx) AS dotted,
             replace(dotted, '.', '') AS e,
             unnest((SELECT list(streak_length) FROM streak_lengths)) AS streak_length
      FROM due_events GROUP BY worker_id, task)
