-- The reporting facility of every appointment.
WITH assigned AS (
    SELECT DISTINCT sch_id,
           CASE WHEN upper(rtrim(dept, ' ')) = 'MED' AND upper(rtrim(location, ' ')) = 'NORTH'
                    THEN 77
                WHEN upper(rtrim(dept, ' ')) = 'RAD' AND upper(rtrim(activity, ' ')) = 'V7' THEN 89
                WHEN upper(rtrim(dept, ' ')) = 'RAD' AND activity IS NOT NULL THEN 102
                ELSE 5 END::BIGINT AS facility_id
    FROM vw_schedule
)
SELECT sch_id, facility_id, facility_name
FROM assigned
JOIN (VALUES (77, 'North Clinic'), (89, 'Radiosurgery Suite'), (102, 'Radiation Center'),
             (5, 'Main Campus')) AS facilities(facility_id, facility_name) USING (facility_id)
