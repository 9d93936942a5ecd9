-- uses: condition_contrasts, retained_cohort
SELECT 'all' AS cohort, * FROM condition_contrasts
UNION ALL
SELECT 'retained', * FROM {condition_contrasts over cohort_events = retained_cohort}
