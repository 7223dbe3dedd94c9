-- The codes that no administrative rule catches, with their uses.
SELECT * EXCLUDE (is_administrative, run_date) FROM $codes_mart WHERE is_administrative = 'N'
