-- Each requested activity with the first captured appointment for it within 180 days.
SELECT DISTINCT ON (r.orc_set_id, r.prs_id, r.obs_dttm)
       r.orc_set_id, r.prs_id, r.obs_dttm, o.pat_id1, v.sch_id,
       (v.app_dttm::DATE - r.obs_dttm::DATE)::INT AS wait_days
FROM obs_req r
JOIN $scheduling_codes s ON s.prs_id = r.prs_id
JOIN clinical_orders o ON o.orc_set_id = r.orc_set_id AND o.version = 0 AND o.order_type = 1
LEFT JOIN (SELECT * FROM vw_schedule WHERE upper(rtrim(status, ' ')) IN ('F', 'O')) v
  ON v.pat_id1 = o.pat_id1 AND lower(rtrim(v.activity, ' ')) = lower(rtrim(s.sch_activity, ' '))
 AND v.app_dttm BETWEEN r.obs_dttm AND r.obs_dttm + INTERVAL 180 DAY
WHERE r.version = 0 AND r.obs_dttm IS NOT NULL AND o.pat_id1 IS NOT NULL
ORDER BY v.app_dttm, v.sch_id
