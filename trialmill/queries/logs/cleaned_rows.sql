-- uses: accepted_rows
SELECT * REPLACE (
           CASE WHEN task IN ('stopSignal', 'motorSelectiveStop')
                THEN coalesce(key_press = correct_response, false)::DOUBLE
                ELSE correct END AS correct),
       CASE WHEN task IN ('stopSignal', 'motorSelectiveStop')
            THEN coalesce(key_press = -1, false) END AS stopped
FROM accepted_rows a
WHERE trial_type IS DISTINCT FROM 'text'
  AND (trial_id IS NULL OR trial_id NOT IN (
      'fmri_response_test', 'fmri_scanner_wait', 'fmri_trigger_wait', 'fmri_buffer',
      'scanner_wait', 'scanner_rest', 'end'))
  AND NOT EXISTS (FROM drop_rules d
                  WHERE d.exp_id = a.experiment_exp_id AND d.trial_id = a.trial_id)
