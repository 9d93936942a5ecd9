-- uses: delivered_records
SELECT path AS run_id, task, row_idx, s['worker_id'] AS worker_id, s['trial_id'] AS trial_id,
       if(task = 'ANT', s['cue'] || '_' || s['flanker_type'], s['trial_type']) AS trial_type,
       s['condition'] AS condition, s['cue'] AS cue, s['flanker_type'] AS flanker_type,
       s['action'] AS action, s['choice'] AS choice, s['switch_type'] AS switch_type,
       d['onset'] AS onset, d['duration'] AS duration, d['response_time'] AS response_time,
       d['gain_amount'] AS gain_amount, d['gain_probability'] AS gain_probability,
       d['loss_amount'] AS loss_amount, d['loss_probability'] AS loss_probability,
       d['ss_delay'] AS ss_delay, d['cti'] AS cti,
       i['key_press'] AS key_press, i['correct_response'] AS correct_response,
       i['coded_response'] AS coded_response, i['planning'] AS planning,
       if(task IN ('stopSignal', 'motorSelectiveStop'),
          coalesce(key_press = correct_response, false)::DOUBLE, d['correct']) AS correct,
       CASE lower(s['stopped']) WHEN 'true' THEN true WHEN 'false' THEN false END AS stopped
FROM delivered_records
