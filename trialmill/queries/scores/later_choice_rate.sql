-- uses: cohort_events
SELECT worker_id, count(*) FILTER (choice IN ('larger_later', 'smaller_sooner')) AS n_choices,
       count(*) FILTER (choice = 'larger_later') / nullif(n_choices, 0) AS later_choice_rate
FROM cohort_events WHERE task = 'discountFix' GROUP BY worker_id
