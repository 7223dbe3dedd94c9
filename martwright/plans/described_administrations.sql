-- Doses given, with labels.
WITH label_book AS (SELECT entry_id, entry_text FROM code_book WHERE kind = 'obs_def')
SELECT DISTINCT a.rxa_set_id, a.rxo_set_id, a.orc_set_id, a.pat_id1,
       a.adm_dttm AS adm_start_dttm, a.adm_end_dttm, a.adm_code,
       if(a.adm_code = 0, coalesce(c.description, ' '), d.drug_label) AS drug_label,
       coalesce(d.generic_name, '') AS drug_generic_name,
       coalesce(kind.entry_text, ' ') AS drug_type, d.med_id, a.adm_amount,
       unit.entry_text AS adm_units, route.entry_text AS adm_route,
       CASE a.status_enum WHEN 0 THEN 'Unknown' WHEN 2 THEN 'Close' WHEN 3 THEN 'Complete'
            WHEN 5 THEN 'Approve' WHEN 6 THEN 'Process Lock' ELSE 'other' END AS adm_status,
       d.drg_id, a.prs_id
FROM pharm_adm a
LEFT JOIN drug d ON d.drg_id = a.adm_code
LEFT JOIN cpt c ON c.prs_id = a.prs_id
LEFT JOIN label_book kind ON kind.entry_id = d.drug_type
LEFT JOIN label_book unit ON unit.entry_id = a.adm_units
LEFT JOIN label_book route ON route.entry_id = a.admin_route
WHERE a.adm_dttm >= TIMESTAMP '2010-01-01' AND a.status_enum NOT IN (1, 4, 7) AND a.adm_code <> 929
