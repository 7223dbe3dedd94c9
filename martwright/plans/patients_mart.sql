-- Every patient and record number, flagged as a real person or a test record.
SELECT pat_id1, mrn, pat_name,
       CASE WHEN by_id OR by_name OR by_pattern OR by_mrn_list OR by_mrn_letter OR by_mrn_blank
            THEN 'N' ELSE 'Y' END AS is_valid,
       TIMESTAMP '2024-01-01' AS run_date
FROM $patient_rule_flags
