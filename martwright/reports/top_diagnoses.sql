-- Each year's ten diagnosis codes with the most patients.
WITH held AS (
    SELECT pat_id1, upper(rtrim(diag_code, ' ')) AS code, year(appt_date)::INT AS service_year,
           min(service_year) OVER (PARTITION BY pat_id1, code) AS first_year
    FROM $diagnoses_mart
    WHERE code <> ''
), yearly AS MATERIALIZED (
    SELECT service_year, code, count(DISTINCT pat_id1) AS patients,
           count(DISTINCT pat_id1) FILTER (service_year = first_year) AS first_time_patients
    FROM held
    GROUP BY service_year, code
)
SELECT y.service_year,
       row_number() OVER (PARTITION BY y.service_year ORDER BY y.patients DESC, y.code)::INT
           AS position,
       y.code AS diag_code, y.patients, y.first_time_patients,
       coalesce(p.patients, 0) AS previous_patients
FROM yearly y LEFT JOIN yearly p ON p.code = y.code AND p.service_year = y.service_year - 1
QUALIFY position <= 10
