-- uses: all_events
SELECT * REPLACE (event_idx AS row_idx) FROM all_events
