-- Each year's new patients, followed through the later years.
WITH seen AS MATERIALIZED (
    SELECT DISTINCT pat_id1, year(appt_date) AS seen_year,
           min(year(appt_date)) OVER (PARTITION BY pat_id1)::INT AS cohort_year,
           max(year(appt_date)) OVER () AS latest_year
    FROM $visits_mart
    WHERE visit_key IS NOT NULL
)
SELECT cohort_year, years_since, count(DISTINCT pat_id1) AS cohort_patients,
       count(DISTINCT pat_id1) FILTER (seen_year = cohort_year + years_since) AS seen_patients,
       count(DISTINCT pat_id1) FILTER (seen_year >= cohort_year + years_since) AS retained_patients,
       retained_patients / cohort_patients AS retained_share
FROM (SELECT *, unnest(range(latest_year - cohort_year + 1))::INT AS years_since FROM seen)
GROUP BY cohort_year, years_since
