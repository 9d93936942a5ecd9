-- uses: cohort_events
WITH sides AS (
    SELECT *, CASE contrast WHEN 'ant_conflict' THEN flanker_type WHEN 'ant_orienting' THEN cue
                  ELSE if(task = 'twoByTwo', switch_type, trial_type) END AS side
    FROM cohort_events JOIN (VALUES
        ('stroop_effect', 'stroop', 'incongruent', 'congruent'),
        ('ant_conflict', 'ANT', 'incongruent', 'congruent'),
        ('ant_orienting', 'ANT', 'double', 'spatial'),
        ('dpx_expectancy', 'DPX', 'AY', 'BX'),
        ('task_switch_cost', 'twoByTwo', 'task_switch', 'cue_switch'),
        ('cue_switch_cost', 'twoByTwo', 'cue_switch', 'cue_stay')
    ) contrasts(contrast, task, one, other) USING (task)
)
SELECT worker_id, contrast, avg(response_time) FILTER (side = one) AS mean_first,
       avg(response_time) FILTER (side = other) AS mean_second, mean_first - mean_second AS effect
FROM sides GROUP BY worker_id, contrast
