-- uses: card_screens
SELECT * EXCLUDE (corrected_risk) FROM card_screens
