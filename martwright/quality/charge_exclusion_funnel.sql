-- Charges per service year by the first reason for which they are not staged.
WITH judged AS (
    SELECT chg_id, year(proc_dttm)::INT AS service_year,
           CASE WHEN (proc_dttm >= TIMESTAMP '2010-01-01') IS NOT TRUE THEN 'out_of_range'
                WHEN (pat_id1 IN $real_patients) IS NOT TRUE THEN 'invalid_patient'
                WHEN reviewed IS DISTINCT FROM 1 THEN 'unreviewed'
                WHEN is_void IS DISTINCT FROM 0 THEN 'void'
                WHEN (1 IN (prof_esi, tech_esi)) IS NOT TRUE THEN 'unexported'
                WHEN prs_id IN (SELECT prs_id FROM $codes_mart WHERE is_billing = 'Y') THEN 'staged'
                ELSE 'not_billable' END AS outcome
    FROM charge
)
SELECT service_year, outcome, count(DISTINCT chg_id) AS charges,
       charges / sum(charges) OVER (PARTITION BY service_year) AS share
FROM judged
GROUP BY service_year, outcome
