-- Each patient with name and record numbers.
SELECT pat_id1, mrn, pat_name FROM $patient_rule_flags
