-- The drug mart after a load at the cut-off and a refresh that adds every other dose.
WITH first_drugs AS MATERIALIZED $drugs_at_cutoff,
staged_visits AS MATERIALIZED $visits_refresh
FROM (FROM first_drugs
      UNION ALL SELECT * REPLACE (TIMESTAMP '2024-01-02' AS run_date) FROM $drugs_of_staged_visits)
QUALIFY run_date = min(run_date) OVER (
    PARTITION BY rxa_set_id, rxo_set_id, orc_set_id, pat_id1, adm_start_dttm, adm_end_dttm,
                 adm_code, adm_amount, adm_units, adm_route, adm_status, prs_id)
