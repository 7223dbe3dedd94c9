-- Reviewed, exported and standing charges of real patients.
SELECT DISTINCT * EXCLUDE (reviewed, is_void, prof_esi, tech_esi, hsp_code)
FROM charge
WHERE reviewed = 1 AND is_void = 0 AND 1 IN (prof_esi, tech_esi)
  AND proc_dttm >= TIMESTAMP '2010-01-01' AND pat_id1 IN $real_patients
