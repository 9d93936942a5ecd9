-- uses: accepted_rows
SELECT run_id, row_idx, trial_id,
       CASE WHEN a.condition IN ('PA_with_intermediate', 'PA_without_intermediate') THEN 'test'
            ELSE exp_stage END AS exp_stage,
       if(trial_id = 'feedback', lag(problem_id) OVER run, problem_id) AS problem_id,
       if(trial_id = 'feedback', lag(a.condition) OVER run, a.condition) AS condition
FROM accepted_rows a WHERE task = 'WATT'
WINDOW run AS (PARTITION BY run_id ORDER BY row_idx)
