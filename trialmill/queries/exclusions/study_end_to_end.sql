-- variant: cohort_events = built_cohort
-- uses: pair_verdicts
FROM pair_verdicts
