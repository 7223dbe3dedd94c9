-- Runs of a patient's radiation days, at most 14 days apart.
WITH marked AS (
    SELECT *, appt_date - lag(appt_date) OVER (PARTITION BY pat_id1 ORDER BY appt_date) AS gap
    FROM (SELECT DISTINCT pat_id1, appt_date FROM $visits_mart
          WHERE facility_id IN (89, 102) AND visit_key IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 14)
               OVER (PARTITION BY pat_id1 ORDER BY appt_date)::INT AS course_number
    FROM marked
), courses AS (
    SELECT pat_id1, course_number, min(appt_date) AS start_date, max(appt_date) AS end_date,
           count(*) AS treatment_days, max(if(gap <= 14, gap, 0))::INT AS longest_gap_days,
           list(appt_date) AS attended
    FROM numbered
    GROUP BY pat_id1, course_number
)
SELECT * EXCLUDE (attended),
       len([d FOR d IN generate_series(start_date, end_date, INTERVAL 1 DAY)
            IF isodow(d) <= 5 AND NOT list_contains(attended, d::DATE)])::INT AS missed_weekdays
FROM courses
