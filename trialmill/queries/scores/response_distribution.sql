-- uses: cohort_events
SELECT worker_id, count(*) AS n_items,
       count(*) FILTER (coded_response = 1) / n_items AS option_1_rate,
       count(*) FILTER (coded_response = 2) / n_items AS option_2_rate,
       count(*) FILTER (coded_response = 3) / n_items AS option_3_rate,
       count(*) FILTER (coded_response = 4) / n_items AS option_4_rate,
       count(*) FILTER (coded_response = 5) / n_items AS option_5_rate
FROM cohort_events WHERE task = 'surveyMedley' GROUP BY worker_id
