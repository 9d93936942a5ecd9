-- uses: csv_cells
WITH typed AS (
    SELECT path, row_idx, lower(column_name) AS name, cell,
           CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(TRY_CAST(cell AS DOUBLE))
                THEN TRY_CAST(cell AS DOUBLE) END AS number
    FROM csv_cells
), records AS (
    SELECT path, row_idx,
           map_from_entries(list((name, cell))
               FILTER (cell NOT IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'nan', 'NaN'))) AS s,
           map_from_entries(list((name, number))) AS d,
           map_from_entries(list((name, TRY_CAST(number AS INT))) FILTER (number % 1 = 0)) AS i
    FROM typed GROUP BY ALL
)
SELECT path AS run_id, row_idx, split_part(split_part(path, '/', -1), '_', 1) AS worker_id,
       s['exp_id'] AS exp_id, s['trial_id'] AS trial_id, s['trial_type'] AS trial_type,
       s['exp_stage'] AS exp_stage, s['correct'] AS correct, s['condition'] AS condition,
       s['cue'] AS cue, s['flanker_type'] AS flanker_type, s['choice'] AS choice,
       s['ss_trial_type'] AS ss_trial_type, s['item_text'] AS item_text, s['response'] AS response,
       s['task_switch'] AS task_switch, s['cue_switch'] AS cue_switch,
       s['stim_color'] AS stim_color, s['text'] AS text,
       d['time_elapsed'] AS time_elapsed, d['block_duration'] AS block_duration,
       d['stim_duration'] AS stim_duration, d['rt'] AS rt, d['ss_delay'] AS ss_delay,
       d['gain_amount'] AS gain_amount, d['loss_amount'] AS loss_amount,
       d['small_amount'] AS small_amount, d['large_amount'] AS large_amount,
       i['key_press'] AS key_press, i['correct_response'] AS correct_response,
       i['num_cards'] AS num_cards, i['num_loss_cards'] AS num_loss_cards,
       i['num_click_in_round'] AS num_click_in_round, i['later_delay'] AS later_delay,
       i['coded_response'] AS coded_response, i['problem_id'] AS problem_id,
       i['num_moves_made'] AS num_moves_made,
       CASE lower(s['clicked_on_loss_card']) WHEN 'true' THEN true WHEN 'false' THEN false END
           AS clicked_on_loss_card
FROM records
