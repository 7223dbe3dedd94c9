-- All current rows of the slips that count as visits.
SELECT DISTINCT v.pat_id1, v.app_dttm::DATE AS appt_date, r.sch_set_id, v.app_dttm AS appt_dttm,
       v.activity,
       coalesce(if(trim(c.description, ' ') <> '', c.description, NULL),
                if(trim(v.short_desc, ' ') <> '', v.short_desc, NULL), v.activity) AS activity_desc,
       v.location_id AS sch_loc, v.staff_id AS provider_id,
       if(v.duration_time >= 0,
          printf('%02d:%02d', v.duration_time // 60, v.duration_time % 60), NULL) AS duration_hrmin,
       r.create_dttm AS sch_set_create_dttm,
       strftime(v.app_dttm, '%Y%m%d') || '-' || v.pat_id1 AS visit_key,
       f.facility_name, f.facility_id, TIMESTAMP '2024-01-01' AS run_date
FROM vw_schedule v
JOIN schedule_rev r ON r.sch_id = v.sch_id
JOIN $appointment_facilities f ON f.sch_id = v.sch_id
LEFT JOIN cpt c ON lower(rtrim(c.hsp_code, ' ')) = lower(rtrim(v.activity, ' '))
WHERE r.sch_set_id IN (SELECT sch_set_id FROM $eligible_visit_sets)
