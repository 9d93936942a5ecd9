-- uses: events_attention, events_cards, events_discount, events_expectancy, events_motor_stop
-- uses: events_stop, events_stroop, events_survey, events_switching, events_tower
WITH logged AS (
    FROM events_attention UNION ALL BY NAME FROM events_cards
    UNION ALL BY NAME FROM events_discount UNION ALL BY NAME FROM events_expectancy
    UNION ALL BY NAME FROM events_motor_stop UNION ALL BY NAME FROM events_stop
    UNION ALL BY NAME FROM events_stroop UNION ALL BY NAME FROM events_survey
    UNION ALL BY NAME FROM events_switching
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY row_idx, part) - 1 AS event_idx
    FROM logged
    UNION ALL BY NAME FROM events_tower
)
FROM numbered
JOIN (SELECT DISTINCT run_id, task, experiment_exp_id FROM cleaned_rows) USING (run_id)
