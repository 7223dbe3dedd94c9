-- The drug mart after a load at the cut-off and a refresh past its newest dose.
WITH first_drugs AS MATERIALIZED $drugs_at_cutoff,
staged_visits AS MATERIALIZED $visits_refresh
SELECT * FROM first_drugs
UNION ALL
SELECT * REPLACE (TIMESTAMP '2024-01-02' AS run_date)
FROM $drugs_of_staged_visits
WHERE adm_start_dttm > (SELECT coalesce(max(adm_start_dttm), TIMESTAMP '2010-01-01')
                        FROM first_drugs)
