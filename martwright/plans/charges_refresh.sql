-- The charge mart after a load at the cut-off and a refresh on everything.
WITH first_charges AS MATERIALIZED $charges_at_cutoff,
staged_visits AS MATERIALIZED $visits_refresh
SELECT * FROM first_charges
UNION ALL
SELECT * REPLACE (TIMESTAMP '2024-01-02' AS run_date)
FROM $charges_of_staged_visits
WHERE chg_id NOT IN (SELECT chg_id FROM first_charges)
