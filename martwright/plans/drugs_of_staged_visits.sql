-- Drug mart rows, given the `staged_visits` that the enclosing statement defines.
SELECT DISTINCT a.pat_id1, a.adm_start_dttm::DATE AS adm_date, a.adm_start_dttm, a.adm_end_dttm,
       a.adm_code, a.drug_label, a.drug_generic_name, a.drug_type, a.med_id,
       b.* EXCLUDE (med_id), a.adm_amount, a.adm_units, a.adm_route, a.adm_status,
       o.order_type, o.ord_provider AS ordering_provider_id, a.drg_id, a.prs_id, v.visit_key,
       a.rxa_set_id, a.rxo_set_id, a.orc_set_id, TIMESTAMP '2024-01-01' AS run_date
FROM $described_administrations a
LEFT JOIN $best_vocabulary_codes b ON b.med_id = a.med_id
LEFT JOIN clinical_orders o ON o.orc_set_id = a.orc_set_id AND o.version = 0
LEFT JOIN staged_visits v ON v.pat_id1 = a.pat_id1 AND v.appt_date = a.adm_start_dttm::DATE
WHERE a.adm_start_dttm > TIMESTAMP '2010-01-01'
