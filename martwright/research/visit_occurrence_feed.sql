-- One row per patient and day seen.
SELECT visit_key, pat_id1, appt_date AS visit_date, min(appt_dttm) AS start_dttm,
       max(appt_dttm) AS last_dttm, count(DISTINCT sch_set_id) AS appointment_sets,
       count(DISTINCT v.facility_id) AS facilities,
       first(v.facility_id ORDER BY appt_dttm, sch_set_id, v.facility_id) AS facility_id,
       lag(visit_key) OVER history AS preceding_visit_key,
       (appt_date - lag(appt_date) OVER history)::INT AS days_since_previous
FROM $visits_mart v
WHERE visit_key IS NOT NULL
GROUP BY visit_key, pat_id1, appt_date
WINDOW history AS (PARTITION BY pat_id1 ORDER BY appt_date)
