SELECT DISTINCT * EXCLUDE (recorded_at, received_at) FROM trial_logs
