-- The current result of each assessment of a real patient, with order and same-day visit.
SELECT DISTINCT r.obx_set_id, r.pat_id1, r.obs_dttm, r.obd_id, item.entry_text AS item_label,
       r.obs_value,
       if(regexp_full_match(trim(r.obs_value, ' '), '-?[0-9]{1,14}([.][0-9]{1,4})?'),
          r.obs_value, NULL)::DECIMAL(18, 4) AS value_number,
       unit.entry_text AS unit_label, r.staff_id, r.orc_set_id,
       o.ord_provider AS ordering_provider_id, v.visit_key, TIMESTAMP '2024-01-01' AS run_date
FROM obs_result r
LEFT JOIN code_book item ON item.kind = 'obs_def' AND item.entry_id = r.obd_id
LEFT JOIN code_book unit ON unit.kind = 'obs_def' AND unit.entry_id = r.obs_units
LEFT JOIN clinical_orders o ON o.orc_set_id = r.orc_set_id AND o.version = 0
LEFT JOIN $visits_mart v ON v.pat_id1 = r.pat_id1 AND v.appt_date = r.obs_dttm::DATE
WHERE r.version = 0 AND r.is_void = 0 AND r.obs_dttm >= TIMESTAMP '2010-01-01'
  AND r.pat_id1 IN $real_patients
