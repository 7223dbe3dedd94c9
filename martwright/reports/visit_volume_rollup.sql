-- Slips, visit days, patients and new patients by facility, year and month, with subtotals.
WITH seen AS (
    SELECT *, year(appt_date)::INT AS visit_year, month(appt_date)::INT AS visit_month,
           appt_date = min(appt_date) OVER (PARTITION BY pat_id1) AS first_day
    FROM $visits_mart
    WHERE visit_key IS NOT NULL
)
SELECT CASE grouping(facility_id, visit_year, visit_month)
            WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'facility' ELSE 'total' END AS level,
       facility_id, visit_year, visit_month, count(DISTINCT sch_set_id) AS appointment_sets,
       count(DISTINCT visit_key) AS visit_days, count(DISTINCT pat_id1) AS patients,
       count(DISTINCT pat_id1) FILTER (first_day) AS new_patients
FROM seen
GROUP BY ROLLUP (facility_id, visit_year, visit_month)
HAVING count(*) > 0
