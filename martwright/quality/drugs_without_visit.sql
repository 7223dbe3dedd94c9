-- Patient-days with doses but no staged visit.
SELECT d.pat_id1, d.adm_date, count(DISTINCT d.rxa_set_id) AS administrations,
       count(DISTINCT v.sch_id) AS appointments,
       CASE WHEN d.pat_id1 NOT IN $real_patients THEN 'invalid_patient'
            WHEN appointments = 0 THEN 'no_appointment'
            WHEN bool_or(upper(rtrim(v.status, ' ')) = 'B') THEN 'break'
            WHEN bool_or(coalesce(rtrim(v.status, ' '), '') = '') THEN 'unstatused'
            WHEN bool_or(upper(rtrim(v.status, ' ')) IN ('F', 'O')) THEN 'not_staged'
            ELSE 'not_attended' END AS reason
FROM $drugs_mart d
LEFT JOIN vw_schedule v ON v.pat_id1 = d.pat_id1 AND v.app_dttm::DATE = d.adm_date
WHERE d.visit_key IS NULL AND d.pat_id1 IS NOT NULL
GROUP BY d.pat_id1, d.adm_date
