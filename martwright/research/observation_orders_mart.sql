-- Current requests of real patients' observation orders, with that day's visit.
SELECT DISTINCT r.orc_set_id, r.prs_id, r.obs_dttm, o.pat_id1,
       o.ord_provider AS ordering_provider_id, c.hsp_code, c.description AS cpt_desc, v.visit_key
FROM obs_req r
JOIN cpt c ON c.prs_id = r.prs_id
JOIN clinical_orders o ON o.orc_set_id = r.orc_set_id AND o.version = 0 AND o.order_type = 1
LEFT JOIN $visits_mart v ON v.pat_id1 = o.pat_id1 AND v.appt_date = r.obs_dttm::DATE
WHERE r.version = 0 AND r.obs_dttm >= TIMESTAMP '2010-01-01' AND o.pat_id1 IN $real_patients
