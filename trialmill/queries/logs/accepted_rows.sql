-- uses: repaired_rows, validate_runs
SELECT r.*, v.task,
       if(v.exp_id = 'columbia_card_task_hot', 'columbia_card_task_fmri', v.exp_id)
           AS experiment_exp_id
FROM repaired_rows r JOIN validate_runs v ON r.run_id = v.run_id AND v.status = 'ok'
