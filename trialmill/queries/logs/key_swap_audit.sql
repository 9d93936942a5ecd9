-- uses: log_rows
SELECT run_id, condition, count(*) AS n_trials,
       count(*) FILTER (key_press = correct_response) / count(*) AS accuracy_logged,
       count(*) FILTER (if(key_press IN (71, 82), 153 - key_press, key_press) = correct_response)
           / count(*) AS accuracy_swapped
FROM log_rows
WHERE suffix(run_id, '_stroop.csv') AND exp_stage = 'test'
  AND condition IN ('congruent', 'incongruent') AND key_press IS DISTINCT FROM -1
GROUP BY ALL
