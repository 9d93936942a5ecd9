-- variant: scored_ssrt = corrected_scored_ssrt, passive_screens = corrected_passive_screens
-- variant: outlier_pool = corrected_outlier_pool, planned_cuts = corrected_planned_cuts
-- variant: truncation_exemptions = no_truncation_exemptions
-- uses: exclusion_ledger
FROM exclusion_ledger
