-- One row per visit day and slip, numbered in time order.
WITH appointments AS (
    SELECT DISTINCT ON (visit_key, sch_set_id)
           visit_key, sch_set_id, appt_dttm, activity_desc, sch_loc, provider_id, facility_id
    FROM $visits_mart
    WHERE visit_key IS NOT NULL
    ORDER BY appt_dttm, activity_desc NULLS LAST, sch_loc NULLS LAST, provider_id NULLS LAST,
             facility_id
)
SELECT *, row_number() OVER that_day::INT AS seq_in_day,
       lag(sch_set_id) OVER that_day AS preceding_sch_set_id
FROM appointments
WINDOW that_day AS (PARTITION BY visit_key ORDER BY appt_dttm, sch_set_id)
