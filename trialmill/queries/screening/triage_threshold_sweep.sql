-- variant: streak_lengths = swept_streak_lengths
-- uses: triage_outcomes, score_distances
WITH settings AS (
    SELECT *, unnest([2, 3, 4]) AS outlier_threshold
    FROM triage_outcomes
    LEFT JOIN (SELECT worker_id, task, max(abs(z)) - 1e-10 AS worst
               FROM score_distances GROUP BY ALL) USING (worker_id, task)
)
SELECT outlier_threshold, streak_length, task,
       count(*) FILTER (worst > outlier_threshold) AS n_outlier_pairs,
       count(*) FILTER (worst > outlier_threshold AND decision = 'unusable') AS n_unusable,
       count(*) FILTER (worst > outlier_threshold AND n_kept < n_rows) AS n_cut,
       sum(if(worst > outlier_threshold, n_rows - n_kept, 0))::BIGINT AS rows_removed
FROM settings GROUP BY ALL
