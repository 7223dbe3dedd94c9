-- Kaplan-Meier curves of the wait from tumour diagnosis to treatment, up to the end of 2023.
WITH entries AS (
    SELECT pat_id1, min(appt_date) AS entry FROM $diagnoses_mart WHERE diag_code ILIKE 'TU%'
    GROUP BY pat_id1
    HAVING entry < DATE '2024-01-01'
), treatments AS (
    SELECT pat_id1, appt_date AS day FROM $visits_mart WHERE facility_id IN (89, 102)
    UNION
    SELECT pat_id1, adm_start_dttm::DATE FROM $described_administrations
    WHERE lower(rtrim(drug_type, ' ')) = 'anticancer'
), outcomes AS (
    SELECT entry, (SELECT min(day) FROM treatments t
                   WHERE t.pat_id1 = e.pat_id1 AND day BETWEEN entry AND DATE '2023-12-31') AS began
    FROM entries e
), steps AS (
    SELECT year(entry)::INT AS entry_year,
           (coalesce(began, DATE '2023-12-31') - entry)::INT AS wait_days,
           sum(count(*)) OVER (PARTITION BY entry_year ORDER BY wait_days DESC)::BIGINT AS at_risk,
           count(began) AS treated, count(*) - count(began) AS censored
    FROM outcomes
    GROUP BY entry_year, wait_days
)
SELECT *, product(1 - treated / at_risk) OVER (PARTITION BY entry_year ORDER BY wait_days)
           AS still_waiting
FROM steps
