-- variant: accepted_rows = unvalidated_rows
-- uses: accepted_rows, card_screens, tower_features
WITH derived AS (
    SELECT l.* EXCLUDE (logged_id, file_label, task, nth) REPLACE (
               CASE WHEN l.id IN ('stop_signal', 'motor_selective_stop_signal')
                    THEN coalesce(l.key_press = l.correct_response, false)::DOUBLE
                    WHEN lower(l.correct) IN ('true', 'false') THEN l.correct::BOOLEAN::DOUBLE
                    WHEN regexp_full_match(l.correct, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    THEN l.correct::DOUBLE END AS correct,
               coalesce(c.num_click_in_round, l.num_click_in_round) AS num_click_in_round,
               if(l.id = 'twobytwo' AND l.task_switch IS DISTINCT FROM 'stay', NULL, l.cue_switch)
                   AS cue_switch,
               if(l.task = 'WATT', t.exp_stage, l.exp_stage) AS exp_stage,
               if(l.task = 'WATT', t.problem_id, l.problem_id) AS problem_id,
               if(l.task = 'WATT', t.condition, l.condition) AS condition),
           CASE WHEN l.id IN ('stop_signal', 'motor_selective_stop_signal')
                THEN coalesce(l.key_press = -1, false) END AS stopped,
           action, total_cards, loss_probability, gain_probability, ev, risk,
           paired.block_duration AS cti,
           CASE WHEN l.id = 'twobytwo'
                THEN if(l.task_switch = 'stay', 'cue_' || coalesce(l.cue_switch, 'nan'),
                        'task_' || coalesce(l.task_switch, 'nan')) END AS switch_type
    FROM accepted_rows l
    LEFT JOIN card_screens c USING (run_id, row_idx)
    LEFT JOIN tower_features t USING (run_id, row_idx)
    LEFT JOIN (SELECT run_id, nth, 'stim' AS trial_id, block_duration FROM accepted_rows
               WHERE id = 'twobytwo' AND trial_id = 'cue') paired
           ON (paired.run_id, paired.nth, paired.trial_id) = (l.run_id, l.nth, l.trial_id)
), filled AS (
    SELECT DISTINCT run_id, row_idx
    FROM (SELECT run_id, row_idx, COLUMNS(* EXCLUDE (
              run_id, row_idx, worker_id, view_history, trial_index, internal_node_id, id,
              stim_duration, block_duration, feedback_duration, timing_post_trial, exp_id))::VARCHAR
          FROM derived)
    UNPIVOT (cell FOR name IN (COLUMNS(* EXCLUDE (run_id, row_idx))))
)
SELECT run_id, row_idx, id AS experiment_exp_id, trial_id, time_elapsed, key_press, correct,
       stopped, action, total_cards, num_click_in_round, loss_probability, gain_probability, ev,
       risk, cti, switch_type, cue_switch, exp_stage, problem_id, condition
FROM derived l JOIN filled USING (run_id, row_idx)
WHERE NOT EXISTS (FROM drop_rules d WHERE d.exp_id = l.id AND d.trial_id = l.trial_id)
