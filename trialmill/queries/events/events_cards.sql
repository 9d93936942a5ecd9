-- uses: scan_trials, card_features
WITH cards AS (FROM scan_trials WHERE task = 'CCTHot'), parts AS (
    SELECT run_id, row_idx, 0 AS part, onset, rt / 1000 AS duration, trial_id
    FROM cards WHERE trial_id IS DISTINCT FROM 'ITI'
    UNION ALL
    SELECT run_id, row_idx, 0, onset, duration, 'feedback' FROM cards WHERE trial_id = 'ITI'
    UNION ALL
    SELECT run_id, row_idx, 1, (time_elapsed - block_duration + stim_duration) / 1000,
           (block_duration - stim_duration) / 1000, 'ITI'
    FROM cards WHERE trial_id = 'ITI'
)
SELECT run_id, row_idx, part, p.onset, p.duration, response_time, worker_id, key_press, p.trial_id,
       action, total_cards, gain_amount, loss_amount, gain_probability, loss_probability, ev, risk,
       clicked_on_loss_card::DOUBLE AS clicked_on_loss_card
FROM parts p JOIN cards USING (run_id, row_idx) JOIN card_features USING (run_id, row_idx)
