-- uses: exclusion_ledger
FROM exclusion_ledger WHERE stage = 'behavior'
UNION ALL SELECT * REPLACE ('scan_review' AS stage) FROM exclusion_ledger
