-- Slips with a captured appointment of a real patient for a scheduling activity.
SELECT r.sch_set_id, count(DISTINCT r.sch_id) AS captured_rows, min(v.app_dttm) AS first_dttm
FROM schedule_rev r JOIN vw_schedule v ON v.sch_id = r.sch_id
WHERE r.sch_set_id IS NOT NULL AND r.pat_id1 IN $real_patients
  AND lower(rtrim(r.activity, ' ')) IN (SELECT lower(rtrim(sch_activity, ' '))
                                        FROM $scheduling_codes)
  AND v.pat_id1 IS NOT NULL AND upper(rtrim(v.status, ' ')) IN ('F', 'O')
  AND v.app_dttm >= TIMESTAMP '2010-01-01'
GROUP BY r.sch_set_id
