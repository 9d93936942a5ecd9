-- uses: accepted_rows
WITH odds AS (
    SELECT run_id, row_idx, gain_amount AS gain, loss_amount AS loss,
           CASE key_press WHEN 89 THEN 'draw_card' WHEN 71 THEN 'end_round'
                ELSE key_press::VARCHAR END AS action,
           CASE WHEN lead(trial_id) OVER (PARTITION BY run_id ORDER BY row_idx) = 'ITI'
                THEN num_click_in_round::DOUBLE END AS total_cards,
           num_click_in_round + CASE key_press WHEN 71 THEN 1 ELSE 0 END AS clicks,
           num_loss_cards / nullif(num_cards - clicks + 1, 0) AS loss_probability,
           1 - loss_probability AS gain_probability,
           gain * gain_probability + loss * loss_probability AS worth
    FROM accepted_rows WHERE task = 'CCTHot'
), centred AS (
    SELECT *, worth - avg(worth) OVER (PARTITION BY run_id) AS ev FROM odds
), spread AS (
    SELECT *, [CASE WHEN square >= 0 THEN sqrt(square) END FOR square IN [
                   gain_probability * (gain - around) ^ 2 + loss_probability * (loss - around) ^ 2
                   FOR around IN [ev, worth]]] AS roots
    FROM centred
)
SELECT run_id, row_idx, action, total_cards, clicks AS num_click_in_round, loss_probability,
       gain_probability, ev,
       roots[1] - avg(roots[1]) OVER (PARTITION BY run_id) AS risk,
       roots[2] - avg(roots[2]) OVER (PARTITION BY run_id) AS corrected_risk
FROM spread
