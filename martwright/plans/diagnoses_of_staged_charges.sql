-- Diagnosis mart rows, given the `staged_charges` that the enclosing statement defines.
SELECT DISTINCT pat_id1, appt_date, visit_key, tpg_id, diag_code, entry_text AS diag_desc, run_date
FROM (SELECT pat_id1, appt_date, visit_key, run_date,
             unnest([tpg_id1, tpg_id2, tpg_id3, tpg_id4]) AS tpg_id
      FROM staged_charges)
JOIN code_book ON kind = 'topog' AND entry_id = tpg_id
