-- uses: log_rows, logged_ids
SELECT *, if(logged_id = 'columbia_card_task_hot', 'columbia_card_task_fmri', logged_id) AS id,
       CASE id WHEN 'columbia_card_task_fmri' THEN 'CCTHot' WHEN 'ward_and_allport' THEN 'WATT'
       END AS task,
       row_number() OVER (PARTITION BY run_id, trial_id ORDER BY row_idx) AS nth
FROM log_rows JOIN logged_ids USING (run_id)
