-- Patients seen on each day and within the 90 days up to it, by listing every active day.
WITH seen AS MATERIALIZED (
    SELECT DISTINCT pat_id1, appt_date AS day FROM $visits_mart WHERE visit_key IS NOT NULL
), active AS MATERIALIZED (
    SELECT DISTINCT pat_id1, day + unnest(range(90))::INT AS day FROM seen
), carried AS (
    SELECT pat_id1, day + 1 AS day FROM active
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS census_date
    FROM seen
)
SELECT census_date,
       (SELECT count(*) FROM seen WHERE day = census_date) AS seen_patients,
       (SELECT count(*) FROM active WHERE day = census_date) AS active_patients,
       (SELECT count(*) FROM (FROM active EXCEPT FROM carried) WHERE day = census_date)
           AS became_active,
       (SELECT count(*) FROM (FROM carried EXCEPT FROM active) WHERE day = census_date) AS lapsed
FROM calendar
