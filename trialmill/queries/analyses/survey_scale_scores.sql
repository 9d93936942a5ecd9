-- uses: cohort_events
SELECT worker_id, scale_name, count(*) AS n_shown,
       count(*) FILTER (coded_response BETWEEN 1 AND 5) AS n_answered,
       avg(coded_response) FILTER (coded_response BETWEEN 1 AND 5) AS mean_response
FROM cohort_events JOIN survey_codebook ON trial_type = printf('Q%02d', item_position)
WHERE task = 'surveyMedley' GROUP BY ALL
