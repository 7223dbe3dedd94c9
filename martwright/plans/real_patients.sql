-- The patients who have at least one valid row.
SELECT DISTINCT pat_id1 FROM $patients_mart WHERE is_valid = 'Y'
