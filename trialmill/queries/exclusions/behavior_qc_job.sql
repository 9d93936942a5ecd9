-- variant: cohort_events = merged_events
-- uses: pair_verdicts
FROM pair_verdicts
