-- uses: cohort_events
WITH places AS (
    SELECT worker_id, coalesce(list(place ORDER BY place) FILTER (planning = 1), []) AS plans,
           coalesce(list(place ORDER BY place) FILTER (trial_id = 'feedback'), []) AS ends
    FROM (SELECT *, row_number() OVER (PARTITION BY worker_id ORDER BY run_id, row_idx) AS place
          FROM cohort_events WHERE task = 'WATT')
    GROUP BY worker_id
), moves AS (
    SELECT worker_id, len(plans) AS n_planning, len(ends) AS n_feedback,
           CASE WHEN n_planning = n_feedback
                THEN list_avg([(ends[k] - plan) / 2 - 3 FOR plan, k IN plans]) END AS extra_moves
    FROM places
)
SELECT *, max(extra_moves) OVER () - extra_moves AS reversed_score FROM moves
