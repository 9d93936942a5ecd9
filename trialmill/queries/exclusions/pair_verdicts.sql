-- uses: cohort_events, expected_pairs, exclusion_ledger
SELECT worker_id, task, coalesce(n, 0) AS n_events, coalesce(listed, []) AS reasons,
       listed IS NULL AS kept
FROM expected_pairs
LEFT JOIN (SELECT worker_id, task, count(*) AS n FROM cohort_events GROUP BY ALL)
    USING (worker_id, task)
LEFT JOIN (SELECT worker_id, task, list(reason ORDER BY reason) AS listed
           FROM exclusion_ledger GROUP BY ALL) USING (worker_id, task)
