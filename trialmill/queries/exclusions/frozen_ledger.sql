-- variant: cohort_events = frozen_cohort
-- uses: exclusion_ledger
FROM exclusion_ledger
