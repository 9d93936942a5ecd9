-- variant: log_rows = parsed_log_rows
-- uses: build_events
FROM build_events
