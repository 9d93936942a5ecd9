SELECT 'WATT' AS task, 'feedback' AS trial_id
