-- uses: cleaned_rows
SELECT *, (time_elapsed - block_duration) / 1000 AS onset, stim_duration / 1000 AS duration,
       nullif(rt, -1) / 1000 AS response_time
FROM cleaned_rows WHERE time_elapsed > 0
