SELECT run_id, session FROM run_sessions
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY entered_at DESC) = 1
