-- uses: cohort_events
WITH decisions AS (
    SELECT worker_id, gain_amount * gain_probability + loss_amount * loss_probability AS worth,
           CASE WHEN action IN ('draw_card', 'end_round')
                THEN (action = 'draw_card') = (worth >= 0) END AS is_right
    FROM cohort_events WHERE task = 'CCTHot'
)
SELECT worker_id, count(is_right) AS n_decisions, avg(is_right::DOUBLE) AS score
FROM decisions GROUP BY worker_id
